-- The slots fitted on the tabular training rows.
-- uses: feature_slots
SELECT * EXCLUDE (purpose) FROM feature_slots WHERE purpose = 'tabular'
