-- Four-quarter windows under the default scenario.
-- uses: sequence_targets, feature_vectors
SELECT t.cik, t.ticker, t.row_no, quarter, target_quarter, side, label,
    list(features::FLOAT[] ORDER BY v.row_no) AS history
FROM sequence_targets t
JOIN feature_vectors v ON v.cik = t.cik AND v.ticker = t.ticker AND v.row_no BETWEEN t.row_no - 3 AND t.row_no
WHERE purpose = 'sequence' AND horizon = 'year-ahead' AND threshold = '50%' AND small_only AND t.row_no >= 4
GROUP BY ALL
