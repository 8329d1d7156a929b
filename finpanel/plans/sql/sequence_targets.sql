-- Per scenario, the panel rows that have a target row, and its label.
-- uses: ticker_split, scenarios
SELECT horizon, threshold, small_only, p.cik, p.ticker, p.row_no, p.quarter, f.quarter AS target_quarter,
    sequence_side AS side,
    coalesce(CASE k WHEN 1 THEN f.mc_qtr_growth_pct WHEN 4 THEN f.mc_yr_growth_pct ELSE f.mc_2yr_growth_pct END > cut
        AND (f.small_cap = 1 OR NOT small_only), false)::INT AS label
FROM build_panel p
JOIN build_panel f ON f.cik = p.cik AND f.ticker = p.ticker
JOIN scenarios ON f.row_no - p.row_no = k
JOIN ticker_split s ON s.ticker = p.ticker
