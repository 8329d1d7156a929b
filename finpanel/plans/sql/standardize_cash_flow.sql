-- Cash-flow statements with their filer and the class of their worst identity.
-- uses: cash_flow_totals, cash_flow_details, filers
SELECT adsh, qtrs, f.* EXCLUDE (adsh), t.* EXCLUDE (adsh, qtrs), d.* EXCLUDE (adsh, qtrs),
    if(closing_cash IS NULL, 100, list_max(list_transform([
        [operating_total, operating_continuing + operating_discontinued],
        [financing_total, financing_continuing + financing_discontinued],
        [investing_total, investing_continuing + investing_discontinued],
        [cash_change, operating_total + financing_total + investing_total + exchange_effect]
    ], lambda s: CASE WHEN s[1] IS NULL OR s[2] IS NULL THEN -1 WHEN s[1] = s[2] THEN 0 WHEN s[1] = 0 THEN 100
        WHEN abs((s[1] - s[2]) / s[1]) < 0.01 THEN 1 WHEN abs((s[1] - s[2]) / s[1]) < 0.05 THEN 5
        WHEN abs((s[1] - s[2]) / s[1]) < 0.1 THEN 10 ELSE 100 END))) AS worst_class,
    fye IS NOT NULL AND fy IS NOT NULL AND fp IS NOT NULL AND date IS NOT NULL AS exported
FROM cash_flow_totals t JOIN cash_flow_details d USING (adsh, qtrs) JOIN filers f USING (adsh)
