-- Consecutive blocks of each label's training samples.
-- uses: tabular_samples
SELECT cik, ticker, row_no, label,
    (5 * (row_number() OVER ordered - 1) // count(*) OVER (PARTITION BY label))::INT AS fold_of_5,
    (3 * (row_number() OVER ordered - 1) // count(*) OVER (PARTITION BY label))::INT AS fold_of_3
FROM tabular_samples WHERE side = 'train'
WINDOW ordered AS (PARTITION BY label ORDER BY cik, ticker, row_no)
