-- Each information request with its ticker's newest figures.
-- uses: latest_snapshot
SELECT DISTINCT request_id, r.ticker, if(s.ticker IS NULL, 'unknown_ticker', 'ok') AS status,
    name, market_cap, revenues, gross_profit, net_income, operating_cash_flow
FROM score_requests r LEFT JOIN latest_snapshot s ON s.ticker = r.ticker WHERE route = 'info'
