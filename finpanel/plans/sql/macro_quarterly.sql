-- Quarterly means of the filled months.
-- uses: filled_macro_months
SELECT last_day(make_date(year(date), 3 * quarter(date), 1)) AS quarter_end,
    avg(gdp) AS gdp, avg(interest_rate) AS interest_rate,
    avg(unemployment_rate) AS unemployment_rate, avg(median_cpi) AS median_cpi
FROM filled_macro_months GROUP BY 1
