-- Monthly statistics of the bars.
-- uses: stream_monthly_prices
SELECT * EXCLUDE (trading_days) FROM stream_monthly_prices
