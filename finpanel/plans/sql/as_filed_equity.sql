-- Equity and net income from equity statements as filed.
-- uses: valued_lines
SELECT DISTINCT cik, name, sic, countryba, zipba, countryinc, former, changed, afs, uom,
    try_strptime(ddate::VARCHAR, '%Y%m%d')::DATE AS date,
    try_strptime(period::VARCHAR, '%Y%m%d')::DATE AS filing_date,
    coalesce(avg(value) FILTER (tag = 'StockholdersEquity'),
        avg(value) FILTER (tag = 'StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest')) AS equity,
    coalesce(avg(value) FILTER (tag = 'NetIncomeLoss'), avg(value) FILTER (tag = 'ProfitLoss')) AS net_income
FROM valued_lines WHERE stmt = 'EQ' AND cik IS NOT NULL
GROUP BY adsh, uom, ddate, period, cik, name, sic, countryba, zipba, countryinc, former, changed, afs
HAVING coalesce(equity, net_income) IS NOT NULL
