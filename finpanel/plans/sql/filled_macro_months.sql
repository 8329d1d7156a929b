-- The four series by month from 2000 on, filled forward.
-- uses: newest_observations
WITH firsts AS (
    SELECT series_id, last_day(obs_date) AS date, value FROM newest_observations
    WHERE obs_date BETWEEN DATE '2000-01-01' AND DATE '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY series_id, last_day(obs_date) ORDER BY position) = 1
)
SELECT date,
    last_value(max(value) FILTER (series_id = 'BBKMGDP') IGNORE NULLS) OVER past AS gdp,
    last_value(max(value) FILTER (series_id = 'FEDFUNDS') IGNORE NULLS) OVER past AS interest_rate,
    last_value(max(value) FILTER (series_id = 'UNRATE') IGNORE NULLS) OVER past AS unemployment_rate,
    last_value(max(value) FILTER (series_id = 'MEDCPIM158SFRBCLE') IGNORE NULLS) OVER past AS median_cpi
FROM firsts GROUP BY date
WINDOW past AS (ORDER BY date)
