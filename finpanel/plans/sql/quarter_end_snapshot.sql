-- Each listed ticker's value on each exact quarter end.
-- uses: price_batch_ingest, share_info_extract
WITH calendar AS (
    SELECT ticker,
        last_day(unnest(generate_series(DATE '2010-03-01', DATE '2024-06-01', INTERVAL 3 MONTH))) AS quarter_end
    FROM (SELECT DISTINCT upper(ticker) AS ticker FROM cap_matrix WHERE ticker IS NOT NULL)
), nearby AS (
    SELECT c.ticker, quarter_end, count(trade_date) AS bars, max(close) FILTER (trade_date = quarter_end) AS close
    FROM calendar c LEFT JOIN price_batch_ingest b
        ON b.ticker = c.ticker AND trade_date BETWEEN quarter_end - 5 AND quarter_end + 4
    GROUP BY 1, 2
)
SELECT n.ticker, quarter_end,
    CASE WHEN bars = 0 THEN 'no_prices' WHEN close IS NOT NULL AND i.shares IS NOT NULL THEN 'ok'
        ELSE 'no_close_or_shares' END AS status,
    CASE WHEN bars > 0 THEN i.shares END AS shares, close * i.shares AS market_cap
FROM nearby n LEFT JOIN share_info_extract i ON i.ticker = n.ticker AND is_current
