-- The fact store's contents per statement and tag.
-- uses: fact_store_build
SELECT stmt, tag, count(*) AS fact_rows, count(DISTINCT adsh) AS filings,
    count(*) - count(value) AS null_values, max(ddate) AS last_ddate
FROM fact_store_build GROUP BY stmt, tag
