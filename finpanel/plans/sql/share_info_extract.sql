-- The numeric market cap and share count of each company response.
WITH documents AS (
    SELECT download_id, upper(name) AS ticker, fetched_at, CASE WHEN json_valid(body) THEN body END AS body
    FROM market_downloads WHERE kind = 'share_info' AND status = 200
), figures AS (
    SELECT *,
        CASE WHEN json_type(body, '$.marketCap') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (body ->> '$.marketCap')::DOUBLE END AS market_cap,
        CASE WHEN json_type(body, '$.sharesOutstanding') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (body ->> '$.sharesOutstanding')::DOUBLE END AS shares
    FROM documents
)
SELECT download_id, ticker, market_cap, shares,
    row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, download_id DESC) = 1 AS is_current
FROM figures WHERE market_cap IS NOT NULL OR shares IS NOT NULL
