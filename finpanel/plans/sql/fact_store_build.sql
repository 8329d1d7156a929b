-- The facts of periodic reports, once per statement line that shows them.
SELECT p.stmt, s.archive, n.adsh, p.report, p.line, n.tag, n.version, n.ddate, n.qtrs, n.uom,
    if(isnan(n.value), NULL, n.value) AS value
FROM filing_num n
JOIN filing_sub s ON s.adsh = n.adsh AND s.period = n.ddate
JOIN filing_pre p ON p.adsh = n.adsh AND p.tag = n.tag AND p.version = n.version
WHERE s.form IN ('10-K', '10-Q') AND p.stmt IN ('BS', 'IS', 'CF') AND coalesce(n.coreg, '') = ''
    AND (n.uom = 'USD' OR NOT regexp_full_match(n.uom, '[A-Z]{3}'))
    AND EXISTS (SELECT 1 FROM filing_tag t WHERE t.tag = n.tag AND t.version = n.version AND t.custom = 0)
