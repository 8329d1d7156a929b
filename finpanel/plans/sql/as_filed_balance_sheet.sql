-- Balance sheets as filed, with synonyms merged.
-- uses: common_lines
SELECT DISTINCT cik, name, sic, countryba, zipba, countryinc, former, changed, afs, uom,
    try_strptime(ddate::VARCHAR, '%Y%m%d')::DATE AS date,
    try_strptime(period::VARCHAR, '%Y%m%d')::DATE AS filing_date,
    avg(value) FILTER (tag = 'Assets') AS assets,
    avg(value) FILTER (tag = 'AssetsCurrent') AS assets_current,
    coalesce(avg(value) FILTER (tag = 'CashAndCashEquivalentsAtCarryingValue'),
        avg(value) FILTER (tag = 'Cash')) AS cash_equivalents,
    avg(value) FILTER (tag = 'Liabilities') AS liabilities,
    coalesce(avg(value) FILTER (tag = 'LiabilitiesCurrent'),
        avg(value) FILTER (tag = 'AccruedLiabilitiesCurrent'),
        avg(value) FILTER (tag = 'AccountsPayableAndAccruedLiabilitiesCurrent')) AS current_liabilities,
    coalesce(avg(value) FILTER (tag = 'StockholdersEquity'),
        avg(value) FILTER (tag = 'StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest')) AS equity,
    coalesce(avg(value) FILTER (tag = 'AdditionalPaidInCapital'),
        avg(value) FILTER (tag = 'AdditionalPaidInCapitalCommonStock')) AS paid_in_capital,
    avg(value) FILTER (tag = 'RetainedEarningsAccumulatedDeficit') AS retained_earnings
FROM common_lines WHERE stmt = 'BS'
GROUP BY adsh, uom, ddate, period, cik, name, sic, countryba, zipba, countryinc, former, changed, afs
