-- Exact summary statistics of the panel's numeric and text columns.
-- uses: panel_numbers
WITH frequencies AS (
    SELECT column_name, value, nullif(count(value), 0) AS n
    FROM build_panel UNPIVOT INCLUDE NULLS (value FOR column_name IN (ticker, name, quarter, afs, sic_2d))
    GROUP BY column_name, value
)
SELECT feature AS column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS minimum, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM panel_numbers GROUP BY feature
UNION ALL BY NAME
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS value_count, nullif(count(n), 0) AS distinct_values,
    any_value(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM frequencies GROUP BY column_name
