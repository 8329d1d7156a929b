-- All reports of the companies that hold a record.
WITH figures AS (
    SELECT 'equity' AS measure, cik, name, adsh, date, fy, fp, qtrs, equity AS figure FROM balance_sheets
    UNION ALL SELECT 'gross_profit', cik, name, adsh, date, fy, fp, qtrs, gross_profit FROM income_statements
    UNION ALL SELECT 'cash_change', cik, name, adsh, date, fy, fp, qtrs, cash_change FROM cash_flows
), flagged AS (
    SELECT measure, cik, name, adsh, date, fy || '-' || fp AS fiscal_period, qtrs,
        if(isnan(figure), NULL, figure) AS amount,
        coalesce(amount = max(amount) OVER (PARTITION BY measure), false) AS is_record
    FROM figures
)
SELECT * FROM flagged QUALIFY bool_or(is_record) OVER (PARTITION BY measure, cik)
