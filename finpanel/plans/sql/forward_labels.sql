-- Each panel row's later growth and its labels, per horizon.
-- uses: build_panel, scenarios
SELECT p.cik, p.ticker, p.row_no, horizon, p.quarter,
    CASE k WHEN 1 THEN f.mc_qtr_growth_pct WHEN 4 THEN f.mc_yr_growth_pct ELSE f.mc_2yr_growth_pct END
        AS future_growth,
    (future_growth > 0.3)::INT AS label_30, (future_growth > 0.5)::INT AS label_50,
    label_30 * p.small_cap AS label_30_small, label_50 * p.small_cap AS label_50_small
FROM build_panel p
JOIN build_panel f ON f.cik = p.cik AND f.ticker = p.ticker
JOIN (SELECT DISTINCT horizon, k FROM scenarios) ON f.row_no - p.row_no = k
WHERE future_growth IS NOT NULL
