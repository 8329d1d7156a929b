-- The class balance of the training windows of all 36 sequence scenarios.
-- uses: sequence_targets
SELECT seq_length, c.horizon, c.threshold, c.small_only,
    count(label) AS samples, count(*) FILTER (label = 1) AS positives,
    positives / nullif(samples, 0) AS positive_rate,
    0.4::DOUBLE * samples / nullif(2 * (samples - positives), 0) AS weight_0,
    0.6::DOUBLE * samples / nullif(2 * positives, 0) AS weight_1
FROM (SELECT *, unnest([4, 8, 12]) AS seq_length FROM scenarios) c
LEFT JOIN sequence_targets t ON t.horizon = c.horizon AND t.threshold = c.threshold
    AND t.small_only = c.small_only AND row_no >= seq_length AND side = 'train'
GROUP BY seq_length, c.horizon, c.threshold, c.small_only
