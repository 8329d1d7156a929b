-- Small caps that grew by more than half in a year.
-- uses: build_panel
SELECT cik, ticker, row_no, name, quarter, market_cap, mc_yr_growth_pct
FROM build_panel WHERE small_cap = 1 AND mc_yr_growth_pct > 0.5
