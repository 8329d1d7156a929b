-- Monthly statistics of each price file, read by its own header.
WITH files AS (
    SELECT download_id, split_part(name, '.', 1) AS ticker, regexp_split_to_array(body, '\r?\n') AS lines
    FROM market_downloads WHERE kind = 'price_file' AND status = 200
), split AS (
    SELECT download_id, ticker, string_split(lines[1], ',') AS header,
        generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS cells
    FROM files
), parsed AS (
    SELECT download_id, ticker, line_no,
        try_cast(regexp_extract(cells[list_position(header, 'Date')], '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
        try_cast(regexp_extract(cells[list_position(header, 'Close')], '^[-+0-9.eE]+$') AS DOUBLE) AS close,
        try_cast(regexp_extract(cells[list_position(header, 'Volume')], '^[-+]?\d+$') AS BIGINT) AS volume
    FROM split WHERE list_contains(header, 'Close')
), padded AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY download_id ORDER BY line_no) AS known
    FROM parsed WHERE day >= DATE '2010-01-01'
), paired AS (
    SELECT *, lag(known) OVER (PARTITION BY download_id ORDER BY line_no) AS previous FROM padded
)
SELECT download_id, ticker, strftime(day, '%Y-%m') AS month, avg(close) AS avg_close,
    coalesce(sum(volume), 0)::BIGINT AS volume_total, avg(volume) AS volume_avg,
    stddev_samp(CASE WHEN known > 0 AND previous > 0 THEN ln(known / previous) END)
        * sqrt(count(*) OVER (PARTITION BY download_id)) AS volatility
FROM paired GROUP BY 1, 2, 3
