-- The observations of the newest usable response of each of the four series.
-- uses: macro_observations
SELECT o.* FROM macro_observations o JOIN macro_responses r USING (response_id)
WHERE o.series_id IN ('BBKMGDP', 'FEDFUNDS', 'UNRATE', 'MEDCPIM158SFRBCLE')
QUALIFY rank() OVER (PARTITION BY o.series_id ORDER BY r.fetched_at DESC, response_id DESC) = 1
