-- The unfilled series on every month end of 2010 to 2024.
-- uses: newest_observations
WITH firsts AS (
    SELECT series_id, last_day(obs_date) AS date, value FROM newest_observations
    QUALIFY row_number() OVER (PARTITION BY series_id, last_day(obs_date) ORDER BY position) = 1
), calendar AS (
    SELECT last_day(make_date(2010 + n // 12, 1 + n % 12, 1)) AS date FROM range(180) months(n)
)
SELECT date,
    max(value) FILTER (series_id = 'BBKMGDP') AS gdp,
    max(value) FILTER (series_id = 'FEDFUNDS') AS interest_rate,
    max(value) FILTER (series_id = 'UNRATE') AS unemployment_rate,
    max(value) FILTER (series_id = 'MEDCPIM158SFRBCLE') AS median_cpi
FROM calendar LEFT JOIN firsts USING (date) GROUP BY date
