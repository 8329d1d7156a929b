-- The side of each ticker, by the order of its digest.
-- uses: build_panel
SELECT ticker, count(*) AS panel_rows,
    if(row_number() OVER digests <= (count(*) OVER () + 4) // 5, 'test', 'train') AS tabular_side,
    if(row_number() OVER digests <= (3 * count(*) OVER () + 9) // 10, 'test', 'train') AS sequence_side
FROM build_panel GROUP BY ticker
WINDOW digests AS (ORDER BY md5('42:' || ticker), ticker)
