-- The fitted slots of the feature vectors, for the tabular and for the sequence training rows.
-- uses: feature_cells, tabular_samples
WITH training AS (
    SELECT 'tabular' AS purpose, c.* FROM feature_cells c JOIN tabular_samples USING (cik, ticker, row_no)
    WHERE side = 'train'
    UNION ALL
    SELECT 'sequence', c.* FROM feature_cells c JOIN ticker_split USING (ticker) WHERE sequence_side = 'train'
), centers AS (
    SELECT purpose, place, quantile_cont(number, 0.5) AS center FROM training WHERE number IS NOT NULL GROUP BY ALL
), slots AS (
    SELECT purpose, place, feature, center, coalesce(nullif(
        quantile_cont(coalesce(number, center), 0.75) - quantile_cont(coalesce(number, center), 0.25), 0), 1) AS scale
    FROM training JOIN centers USING (purpose, place) GROUP BY purpose, place, feature, center
    UNION ALL BY NAME
    SELECT purpose, place, feature, text AS category,
        row_number() OVER (PARTITION BY purpose, place ORDER BY count(*) DESC, text) = 1 AS is_fill
    FROM training WHERE text IS NOT NULL GROUP BY purpose, place, feature, text
)
SELECT purpose, (row_number() OVER (PARTITION BY purpose ORDER BY place, category) - 1)::INT AS position,
    feature, category, center, scale, is_fill
FROM slots
