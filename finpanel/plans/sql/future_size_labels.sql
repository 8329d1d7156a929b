-- Whether a ticker's cap, some months on, exceeds the training median.
-- uses: monthly_market_cap
WITH sides AS (
    SELECT ticker,
        if(row_number() OVER (ORDER BY md5('42:' || ticker), ticker) <= (count(*) OVER () + 4) // 5, 'test', 'train')
            AS side
    FROM monthly_market_cap GROUP BY ticker
), months AS (
    SELECT *, median(avg_cap) FILTER (side = 'train') OVER () AS median_cap
    FROM monthly_market_cap JOIN sides USING (ticker)
)
SELECT m.ticker, m.month_end, date_diff('month', m.month_end, f.month_end)::INT AS months_ahead, side, median_cap,
    (f.avg_cap > median_cap)::INT AS label
FROM months m JOIN monthly_market_cap f ON f.ticker = m.ticker
WHERE months_ahead IN (0, 12, 24, 36) AND label IS NOT NULL
