-- Pearson's coefficient of every pair of numeric features.
-- uses: panel_numbers
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS pairs,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM panel_numbers a JOIN panel_numbers b USING (cik, ticker, row_no)
WHERE a.feature < b.feature GROUP BY 1, 2
