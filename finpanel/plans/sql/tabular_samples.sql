-- The panel rows with a known year-ahead outcome, with side and label.
-- uses: forward_labels, ticker_split
SELECT p.*, right(p.quarter, 2) AS qtr, tabular_side AS side, label_50_small AS label
FROM build_panel p JOIN forward_labels USING (cik, ticker, row_no) JOIN ticker_split USING (ticker)
WHERE horizon = 'year-ahead'
