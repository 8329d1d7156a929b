-- The panel rows that have quarterly price statistics.
-- uses: build_panel, quarterly_price_rollup
SELECT p.*, q.avg_close, q.avg_monthly_volume, q.avg_volatility
FROM build_panel p JOIN quarterly_price_rollup q ON q.ticker = upper(p.ticker) AND q.quarter = p.quarter
