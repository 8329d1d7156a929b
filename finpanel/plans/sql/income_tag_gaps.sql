-- Wide income rows per number of common tags that they lack.
-- uses: common_lines
WITH gaps AS (
    SELECT ((SELECT count(*) FROM frequent_tags WHERE stmt = 'IS' AND common) - count(DISTINCT tag))::INT AS missing_tags
    FROM common_lines WHERE stmt = 'IS' GROUP BY adsh, uom, ddate
)
SELECT missing_tags, count(*) AS wide_rows, missing_tags < 20 AS kept FROM gaps GROUP BY missing_tags
