-- Quarterly means of the estimated monthly caps.
-- uses: monthly_market_cap
SELECT ticker, year(month_end) || '-Q' || quarter(month_end) AS quarter,
    avg(avg_cap) AS avg_cap, max(month_end) AS last_month_end
FROM monthly_market_cap GROUP BY 1, 2
