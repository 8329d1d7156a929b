-- The winning bar per listed ticker and UTC day.
WITH dated AS (
    SELECT upper(ticker) AS ticker,
        make_timestamp(epoch_us(try_cast(bar_time AS TIMESTAMPTZ)))::DATE AS trade_date,
        if(isnan(close), NULL, close) AS close, volume, batch
    FROM price_bars WHERE regexp_full_match(bar_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d')
)
SELECT * FROM dated
WHERE trade_date >= DATE '2010-01-01' AND ticker IN (SELECT upper(ticker) FROM cap_matrix)
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY batch DESC, close DESC NULLS LAST, volume DESC NULLS LAST) = 1
