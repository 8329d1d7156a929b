-- The tabular samples with their feature vectors.
-- uses: feature_vectors
SELECT cik, ticker, row_no, side, label, features
FROM tabular_samples JOIN feature_vectors USING (cik, ticker, row_no) WHERE purpose = 'tabular'
