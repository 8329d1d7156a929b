-- Market caps with their growth over 1, 4 and 8 rows, and size flags.
-- uses: cap_cells
SELECT cik, ticker, date, year(date) || '-Q' || quarter(date) AS quarter, market_cap,
    market_cap - lag(market_cap, 1) OVER history AS mc_qtr_growth,
    mc_qtr_growth / nullif(lag(market_cap, 1) OVER history, 0) AS mc_qtr_growth_pct,
    market_cap - lag(market_cap, 4) OVER history AS mc_yr_growth,
    mc_yr_growth / nullif(lag(market_cap, 4) OVER history, 0) AS mc_yr_growth_pct,
    market_cap - lag(market_cap, 8) OVER history AS mc_2yr_growth,
    mc_2yr_growth / nullif(lag(market_cap, 8) OVER history, 0) AS mc_2yr_growth_pct,
    (market_cap <= 2000)::INT AS small_cap,
    (market_cap < 300)::INT AS micro_cap
FROM cap_cells
WINDOW history AS (PARTITION BY cik, ticker ORDER BY date, market_cap)
