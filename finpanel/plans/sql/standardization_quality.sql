-- Statements derived from raw facts, per identity and error class.
-- uses: balance_sheet_items, income_operating_items, income_net_items, cash_flow_totals
WITH identities AS (
    SELECT 'BS' AS stmt, [
        [assets, assets_current + assets_noncurrent],
        [liabilities, liabilities_current + liabilities_noncurrent],
        [assets, liabilities + equity],
        [liabilities_and_equity, liabilities + equity]
    ] AS sides FROM balance_sheet_items
    UNION ALL SELECT 'IS', [
        [revenues, cost_of_revenue + gross_profit],
        [gross_profit, operating_expenses + operating_income],
        [pretax_income, income_tax + continuing_income],
        [profit_loss, continuing_income + discontinued_income],
        [profit_loss, net_income + minority_income]
    ] FROM income_operating_items JOIN income_net_items USING (adsh, qtrs)
    UNION ALL SELECT 'CF', [
        [operating_total, operating_continuing + operating_discontinued],
        [financing_total, financing_continuing + financing_discontinued],
        [investing_total, investing_continuing + investing_discontinued],
        [cash_change, operating_total + financing_total + investing_total + exchange_effect]
    ] FROM cash_flow_totals
), numbered AS (
    SELECT stmt, generate_subscripts(sides, 1)::INT AS identity_no, unnest(sides) AS s FROM identities
), graded AS (
    SELECT stmt, identity_no,
        CASE WHEN s[1] IS NULL OR s[2] IS NULL THEN -1 WHEN s[1] = s[2] THEN 0 WHEN s[1] = 0 THEN 100
            WHEN abs((s[1] - s[2]) / s[1]) < 0.01 THEN 1 WHEN abs((s[1] - s[2]) / s[1]) < 0.05 THEN 5
            WHEN abs((s[1] - s[2]) / s[1]) < 0.1 THEN 10 ELSE 100 END AS error_class
    FROM numbered
)
SELECT stmt, identity_no, error_class, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY stmt, identity_no) AS share
FROM graded GROUP BY stmt, identity_no, error_class
