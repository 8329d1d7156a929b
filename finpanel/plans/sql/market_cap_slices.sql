-- The first, the last and ten middle rows of the ordered market caps.
-- uses: cap_cells
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY cik, ticker, date, market_cap) - 1 AS position, cik, ticker, date, market_cap
    FROM cap_cells
)
SELECT 'head' AS slice, * FROM numbered WHERE position < 5
UNION ALL SELECT 'tail', * FROM numbered WHERE position >= (SELECT count(*) FROM numbered) - 5
UNION ALL SELECT 'range', * FROM numbered WHERE position BETWEEN 1042 AND 1051
