-- The figures of each company's fiscal years, from the annual report filed last.
WITH balances AS (
    SELECT adsh, cik, if(isnan(assets), NULL, assets) AS assets, if(isnan(equity), NULL, equity) AS equity, report
    FROM balance_sheets
), flows AS (
    SELECT adsh, cik, if(isnan(operating_total), NULL, operating_total) AS operating_total,
        if(isnan(financing_total), NULL, financing_total) AS financing_total,
        if(isnan(investing_total), NULL, investing_total) AS investing_total, report
    FROM cash_flows WHERE fp = 'FY' AND qtrs = 4
), incomes AS (
    SELECT cik, fy, name, adsh, date, filed, report, if(isnan(revenues), NULL, revenues) AS revenues,
        if(isnan(gross_profit), NULL, gross_profit) AS gross_profit,
        if(isnan(operating_income), NULL, operating_income) AS operating_income,
        if(isnan(net_income), NULL, net_income) AS net_income
    FROM income_statements WHERE fp = 'FY' AND qtrs = 4 AND fy IS NOT NULL
)
SELECT cik, fy, name, adsh, date, revenues, gross_profit, operating_income, net_income,
    assets, equity, operating_total, financing_total, investing_total
FROM (
    SELECT * FROM incomes QUALIFY row_number() OVER (
        PARTITION BY cik, fy ORDER BY filed DESC, adsh DESC, report, date DESC, name DESC,
            revenues DESC, gross_profit DESC, operating_income DESC, net_income DESC) = 1
) i
LEFT JOIN (
    SELECT * FROM balances
    QUALIFY row_number() OVER (PARTITION BY cik, adsh ORDER BY report, assets DESC, equity DESC) = 1
) b USING (cik, adsh)
LEFT JOIN (
    SELECT * FROM flows QUALIFY row_number() OVER (
        PARTITION BY cik, adsh ORDER BY report, operating_total DESC, financing_total DESC, investing_total DESC) = 1
) c USING (cik, adsh)
