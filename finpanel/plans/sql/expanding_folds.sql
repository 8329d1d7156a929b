-- The hold-out and five expanding folds of each company.
-- uses: company_series
WITH folds AS (
    SELECT cik, fold, if(fold = 0, 4 * n // 5, n - (6 - fold) * (n // 6)) AS train_rows,
        if(fold = 0, n - train_rows, n // 6) AS test_rows
    FROM (SELECT cik, n, unnest([0, 1, 2, 3, 4, 5]) AS fold FROM company_series WHERE place = 1)
)
SELECT f.*, a.date AS train_end, b.date AS test_start, c.date AS test_end
FROM folds f
JOIN company_series a ON a.cik = f.cik AND a.place = train_rows
JOIN company_series b ON b.cik = f.cik AND b.place = train_rows + 1
JOIN company_series c ON c.cik = f.cik AND c.place = train_rows + test_rows
