-- One row per element of a successful response's observations.
WITH arrays AS (
    SELECT response_id, series_id,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.observations[*]') AS elements
    FROM macro_responses WHERE status = 200
), elements AS (
    SELECT response_id, series_id, generate_subscripts(elements, 1) - 1 AS position, unnest(elements) AS element
    FROM arrays
)
SELECT response_id, series_id, position::INT AS position,
    try_cast(regexp_extract(element ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS obs_date,
    try_cast(regexp_extract(element ->> 'value', '^[-+0-9.eE]+$') AS DOUBLE) AS value
FROM elements
