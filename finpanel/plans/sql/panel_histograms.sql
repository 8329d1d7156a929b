-- Ten equal-width bins per feature.
-- uses: main_feature_values
WITH bins AS (
    SELECT feature, min(value) AS lo, max(value) AS hi, unnest(range(10))::INT AS bin
    FROM main_feature_values GROUP BY feature
)
SELECT feature, bin, lo + bin * (hi - lo) / 10 AS lower_edge, lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
    count(*) FILTER (bin = CASE WHEN lo = hi THEN 0 WHEN value = hi THEN 9
        ELSE floor((value - lo) * 10 / (hi - lo)) END) AS row_count
FROM bins JOIN main_feature_values USING (feature) GROUP BY feature, bin, lo, hi
