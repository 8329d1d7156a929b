-- Quartiles, whiskers and outliers.
-- uses: main_feature_values
WITH fences AS (
    SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM main_feature_values GROUP BY feature
)
SELECT feature, q1, median, q3,
    min(value) FILTER (value BETWEEN low AND high) AS whisker_low,
    max(value) FILTER (value BETWEEN low AND high) AS whisker_high,
    count(*) FILTER (value < low) AS outliers_low, count(*) FILTER (value > high) AS outliers_high
FROM main_feature_values JOIN fences USING (feature) GROUP BY feature, q1, median, q3
