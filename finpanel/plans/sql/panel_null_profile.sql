-- Missing values per panel column.
-- uses: build_panel
WITH counts AS (SELECT count(*) AS total, count(COLUMNS(* EXCLUDE (row_no))) FROM build_panel)
SELECT column_name, total - present AS nulls, (total - present) / nullif(total, 0) AS null_share,
    (row_number() OVER (ORDER BY present, column_name))::INT AS place
FROM counts UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (total))))
