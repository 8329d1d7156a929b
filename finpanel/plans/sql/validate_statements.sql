-- The error of every ready statement in each of its identities.
WITH identities AS (
    SELECT 'BS' AS stmt, adsh, report, qtrs, [
        [assets, assets_current + assets_noncurrent],
        [liabilities, liabilities_current + liabilities_noncurrent],
        [assets, liabilities + equity],
        [liabilities_and_equity, liabilities + equity]
    ] AS sides FROM balance_sheets
    UNION ALL SELECT 'IS', adsh, report, qtrs, [
        [revenues, cost_of_revenue + gross_profit],
        [gross_profit, operating_expenses + operating_income],
        [pretax_income, income_tax + continuing_income],
        [profit_loss, continuing_income + discontinued_income],
        [profit_loss, net_income + minority_income]
    ] FROM income_statements
    UNION ALL SELECT 'CF', adsh, report, qtrs, [
        [operating_total, operating_continuing + operating_discontinued],
        [financing_total, financing_continuing + financing_discontinued],
        [investing_total, investing_continuing + investing_discontinued],
        [cash_change, operating_total + financing_total + investing_total + exchange_effect]
    ] FROM cash_flows
), numbered AS (
    SELECT * EXCLUDE (sides), generate_subscripts(sides, 1)::INT AS identity_no, unnest(sides) AS pair
    FROM identities
), checks AS (
    SELECT *, [if(isnan(pair[1]), NULL, pair[1]), if(isnan(pair[2]), NULL, pair[2])] AS s FROM numbered
)
SELECT stmt, adsh, report, qtrs, identity_no,
    if(s[1] = s[2], 0, abs(s[1] - s[2]) / nullif(abs(s[1]), 0)) AS relative_error,
    CASE WHEN s[1] IS NULL OR s[2] IS NULL THEN -1 WHEN s[1] = s[2] THEN 0 WHEN s[1] = 0 THEN 100
        WHEN abs((s[1] - s[2]) / s[1]) < 0.01 THEN 1 WHEN abs((s[1] - s[2]) / s[1]) < 0.05 THEN 5
        WHEN abs((s[1] - s[2]) / s[1]) < 0.1 THEN 10 ELSE 100 END AS error_class
FROM checks
