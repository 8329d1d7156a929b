-- How often each statement shows each tag.
-- uses: valued_lines
WITH totals AS (SELECT stmt, count(DISTINCT adsh) AS total FROM valued_lines GROUP BY stmt)
SELECT stmt, tag, count(*) AS fact_rows, count(DISTINCT adsh) AS filings,
    count(*) > 100000 OR count(*) > total / 3 AS common
FROM valued_lines JOIN totals USING (stmt) GROUP BY stmt, tag, total
