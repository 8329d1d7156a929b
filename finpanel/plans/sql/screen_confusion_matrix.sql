-- Past growth as a prediction of future growth, per scenario.
-- uses: forward_labels, label_grid_export
WITH samples AS (
    SELECT horizon, threshold, small_only,
        CASE WHEN threshold = '30%' THEN if(small_only, label_30_small, label_30)
            ELSE if(small_only, label_50_small, label_50) END = 1 AS actual,
        growth IS NOT NULL AS predicted
    FROM scenarios
    LEFT JOIN forward_labels USING (horizon)
    LEFT JOIN label_grid_export USING (horizon, threshold, small_only, cik, ticker, row_no)
)
SELECT horizon, threshold, small_only,
    count(*) FILTER (actual AND predicted) AS tp, count(*) FILTER (NOT actual AND predicted) AS fp,
    count(*) FILTER (actual AND NOT predicted) AS fn, count(*) FILTER (NOT actual AND NOT predicted) AS tn,
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM samples GROUP BY horizon, threshold, small_only
