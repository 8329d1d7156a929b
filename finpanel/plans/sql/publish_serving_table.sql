-- The panel's serving columns.
-- uses: build_panel
SELECT name, ticker,
    * EXCLUDE (name, ticker, cik, row_no, year, mc_qtr_growth, mc_qtr_growth_pct, mc_yr_growth,
        mc_yr_growth_pct, mc_2yr_growth, mc_2yr_growth_pct),
    right(quarter, 2) AS qtr
FROM build_panel
