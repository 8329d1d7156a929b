-- The delivered market caps on a complete daily calendar.
WITH documents AS (
    SELECT download_id, upper(name) AS ticker, fetched_at, CASE WHEN json_valid(body) THEN body END AS body
    FROM market_downloads WHERE kind = 'cap_history' AND status = 200
), pages AS (
    SELECT * EXCLUDE (body),
        if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), json_extract(body, '$.historical[*]')) AS elements
    FROM documents
), elements AS (
    SELECT * EXCLUDE (elements), generate_subscripts(elements, 1) AS place, unnest(elements) AS element FROM pages
), records AS (
    SELECT ticker, try_cast(regexp_extract(element ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
        CASE WHEN json_type(element, '$.marketCap') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (element ->> 'marketCap')::DOUBLE END AS market_cap
    FROM elements WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, download_id DESC, place DESC) = 1
), calendar AS (
    SELECT ticker, unnest(generate_series(DATE '2010-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT ticker FROM records)
)
SELECT ticker, date, market_cap, records.ticker IS NOT NULL AS observed
FROM calendar LEFT JOIN records USING (ticker, date)
