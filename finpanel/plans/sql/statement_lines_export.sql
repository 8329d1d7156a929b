-- Plain statement lines with each label of their standard tag, and their filer.
SELECT DISTINCT p.adsh, report, line, stmt, p.tag, p.version, tlabel, cik, name, sic, countryba, zipba,
    countryinc, former, changed, afs, stprba, fye, form, period, fy, fp, nciks
FROM filing_pre p
JOIN filing_tag t ON t.tag = p.tag AND t.version = p.version
LEFT JOIN filing_sub s ON s.adsh = p.adsh
WHERE inpth = 0 AND negating = 0 AND stmt IN ('BS', 'IS', 'CF', 'EQ')
    AND datatype = 'monetary' AND custom = 0 AND tlabel IS NOT NULL AND t.version LIKE '%us-gaap%'
