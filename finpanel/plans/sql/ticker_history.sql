-- The serving columns of every requested ticker, numbered by date.
-- uses: build_panel
SELECT row_number() OVER (PARTITION BY ticker ORDER BY date, cik, row_no) AS position, name, ticker,
    * EXCLUDE (name, ticker, cik, row_no, year, mc_qtr_growth, mc_qtr_growth_pct, mc_yr_growth,
        mc_yr_growth_pct, mc_2yr_growth, mc_2yr_growth_pct),
    right(quarter, 2) AS qtr
FROM build_panel WHERE ticker IN (SELECT ticker FROM score_requests)
