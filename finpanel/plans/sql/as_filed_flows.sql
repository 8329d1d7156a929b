-- Revenues, cost of goods and gross profit in millions, where all three are reported.
-- uses: main_facts
SELECT DISTINCT cik, name, sic, countryba, zipba, countryinc, afs, qtrs, uom,
    try_strptime(ddate::VARCHAR, '%Y%m%d')::DATE AS date,
    try_strptime(period::VARCHAR, '%Y%m%d')::DATE AS filing_date,
    avg(value) FILTER (tag = 'Revenues') / 1000000 AS revenues,
    avg(value) FILTER (tag = 'COGS') / 1000000 AS cogs,
    avg(value) FILTER (tag = 'GrossProfit') / 1000000 AS gross_profit
FROM main_facts JOIN filing_sub USING (adsh) WHERE qtrs != 0
GROUP BY adsh, qtrs, uom, ddate, period, cik, name, sic, countryba, zipba, countryinc, afs
HAVING revenues + cogs + gross_profit IS NOT NULL
