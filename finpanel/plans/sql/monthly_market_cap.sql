-- Closes times the current share count, on every month that a ticker's bars span.
-- uses: price_batch_ingest, share_info_extract
WITH days AS (
    SELECT ticker, trade_date, last_day(trade_date) AS month_end, shares, close * shares AS cap
    FROM price_batch_ingest JOIN share_info_extract USING (ticker)
    WHERE is_current AND shares IS NOT NULL AND trade_date < DATE '2024-06-30'
), calendar AS (
    SELECT ticker, shares, last_day(unnest(generate_series(
        date_trunc('month', min(trade_date)), max(trade_date), INTERVAL 1 MONTH))) AS month_end
    FROM days GROUP BY ticker, shares
)
SELECT ticker, month_end, avg(cap) AS avg_cap, arg_max(cap, trade_date) FILTER (cap IS NOT NULL) AS end_cap, shares
FROM calendar LEFT JOIN days USING (ticker, month_end, shares) GROUP BY ticker, month_end, shares
