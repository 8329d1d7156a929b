-- Every cell of the market-cap matrix that has a company, a ticker and a number.
SELECT cik, ticker, active, strptime(heading, 'cap_%Y_%m_%d')::DATE AS date, market_cap
FROM (UNPIVOT cap_matrix ON COLUMNS('^cap_') INTO NAME heading VALUE market_cap)
WHERE cik IS NOT NULL AND ticker IS NOT NULL AND NOT isnan(market_cap)
