-- The panel rows whose own growth qualifies, per scenario.
-- uses: build_panel, scenarios
SELECT horizon, threshold, small_only, cik, ticker, row_no, quarter,
    CASE k WHEN 1 THEN mc_qtr_growth_pct WHEN 4 THEN mc_yr_growth_pct ELSE mc_2yr_growth_pct END AS growth
FROM build_panel JOIN scenarios ON small_cap = 1 OR NOT small_only
WHERE growth > cut
