-- Quarterly means of the monthly statistics.
-- uses: monthly_price_stats
SELECT ticker, left(month, 4) || '-Q' || (right(month, 2)::INT + 2) // 3 AS quarter,
    avg(avg_close) AS avg_close, avg(volume_total) AS avg_monthly_volume, avg(volatility) AS avg_volatility
FROM monthly_price_stats GROUP BY 1, 2
