-- The distinct tagged numbers of main registrants.
SELECT DISTINCT adsh, tag, version, ddate, qtrs, uom, value
FROM filing_num WHERE coreg IS NULL AND tag IS NOT NULL AND NOT isnan(value)
