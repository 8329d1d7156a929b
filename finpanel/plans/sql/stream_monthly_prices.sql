-- Monthly statistics of the bars, with the number of trading days.
-- uses: price_batch_ingest
WITH padded AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date) AS known
    FROM price_batch_ingest
), paired AS (
    SELECT *, lag(known) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous FROM padded
), returns AS (
    SELECT *, CASE WHEN known > 0 AND previous > 0 THEN ln(known / previous) END AS r FROM paired
)
SELECT ticker, strftime(trade_date, '%Y-%m') AS month, count(*) AS trading_days, avg(close) AS avg_close,
    coalesce(sum(volume), 0)::BIGINT AS volume_total, avg(volume) AS volume_avg,
    if(count(r) < 2, 0, stddev_samp(r) * sqrt(count(r))) AS volatility
FROM returns GROUP BY 1, 2
