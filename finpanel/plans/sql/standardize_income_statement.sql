-- Income statements with their filer and the class of their worst identity.
-- uses: income_operating_items, income_net_items, filers
SELECT adsh, qtrs, f.* EXCLUDE (adsh), o.* EXCLUDE (adsh, qtrs), n.* EXCLUDE (adsh, qtrs),
    list_max(list_transform([
        [revenues, cost_of_revenue + gross_profit],
        [gross_profit, operating_expenses + operating_income],
        [pretax_income, income_tax + continuing_income],
        [profit_loss, continuing_income + discontinued_income],
        [profit_loss, net_income + minority_income]
    ], lambda s: CASE WHEN s[1] IS NULL OR s[2] IS NULL THEN -1 WHEN s[1] = s[2] THEN 0 WHEN s[1] = 0 THEN 100
        WHEN abs((s[1] - s[2]) / s[1]) < 0.01 THEN 1 WHEN abs((s[1] - s[2]) / s[1]) < 0.05 THEN 5
        WHEN abs((s[1] - s[2]) / s[1]) < 0.1 THEN 10 ELSE 100 END)) AS worst_class,
    fye IS NOT NULL AND fy IS NOT NULL AND fp IS NOT NULL AND date IS NOT NULL
    AND (fp = 'Q1' OR fp || ':' || qtrs IN ('Q2:2', 'Q3:3', 'FY:4'))
    AND list_count([
        revenues, cost_of_revenue, gross_profit, operating_expenses, operating_income, pretax_income,
        income_tax, continuing_income, discontinued_income, profit_loss, minority_income, net_income
    ]) = 12 AS exported
FROM income_operating_items o JOIN income_net_items n USING (adsh, qtrs) JOIN filers f USING (adsh)
