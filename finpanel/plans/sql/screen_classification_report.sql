-- The scores of each class and their means, per scenario.
-- uses: screen_confusion_matrix
WITH classes AS (
    SELECT horizon, threshold, small_only, '1' AS entry, "precision", recall, f1, tp + fn AS support
    FROM screen_confusion_matrix
    UNION ALL
    SELECT horizon, threshold, small_only, '0', coalesce(tn / nullif(tn + fn, 0), 0),
        coalesce(tn / nullif(tn + fp, 0), 0), coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0), tn + fp
    FROM screen_confusion_matrix
)
SELECT * FROM classes
UNION ALL
SELECT horizon, threshold, small_only, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY horizon, threshold, small_only
UNION ALL
SELECT horizon, threshold, small_only, 'weighted', sum("precision" * support) / greatest(sum(support), 1),
    sum(recall * support) / greatest(sum(support), 1), sum(f1 * support) / greatest(sum(support), 1),
    sum(support)::BIGINT
FROM classes GROUP BY horizon, threshold, small_only
