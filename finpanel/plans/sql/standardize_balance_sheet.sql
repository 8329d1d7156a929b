-- Balance sheets with their filer and the class of their worst identity.
-- uses: balance_sheet_items, filers
SELECT adsh, f.* EXCLUDE (adsh), i.* EXCLUDE (adsh),
    list_max(list_transform([
        [assets, assets_current + assets_noncurrent],
        [liabilities, liabilities_current + liabilities_noncurrent],
        [assets, liabilities + equity],
        [liabilities_and_equity, liabilities + equity]
    ], lambda s: CASE WHEN s[1] IS NULL OR s[2] IS NULL THEN -1 WHEN s[1] = s[2] THEN 0 WHEN s[1] = 0 THEN 100
        WHEN abs((s[1] - s[2]) / s[1]) < 0.01 THEN 1 WHEN abs((s[1] - s[2]) / s[1]) < 0.05 THEN 5
        WHEN abs((s[1] - s[2]) / s[1]) < 0.1 THEN 10 ELSE 100 END)) AS worst_class,
    fye IS NOT NULL AND fy IS NOT NULL AND fp IS NOT NULL AND date IS NOT NULL AS exported
FROM balance_sheet_items i JOIN filers f USING (adsh)
