-- Monthly means of the delivered market caps.
-- uses: cap_history_daily
SELECT ticker, last_day(date) AS month_end, round_even(avg(market_cap), 2) AS avg_cap
FROM cap_history_daily GROUP BY 1, 2
