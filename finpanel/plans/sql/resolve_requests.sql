-- Each prediction request with its defaults, status and input quarters.
-- uses: build_panel
WITH asked AS (
    SELECT DISTINCT request_id, ticker, coalesce(model_type, 'xgb') AS model_type,
        coalesce(quarter, '2024-Q1') AS quarter, coalesce(seq_length, 4) AS seq_length,
        coalesce(horizon, 'year-ahead') AS horizon, coalesce(threshold, '50%') AS threshold,
        coalesce(small_cap, true) AS small_cap
    FROM score_requests WHERE route = 'predict'
), anchors AS (
    SELECT ticker, quarter, cik, row_no, list(quarter) OVER (PARTITION BY cik, ticker ORDER BY row_no) AS past
    FROM build_panel QUALIFY row_number() OVER (PARTITION BY ticker, quarter ORDER BY date, cik, row_no) = 1
), judged AS (
    SELECT asked.*,
        CASE WHEN horizon NOT IN ('quarter-ahead', 'year-ahead', 'two-years-ahead') THEN 'bad_horizon'
            WHEN threshold NOT IN ('30%', '50%') THEN 'bad_threshold'
            WHEN model_type NOT IN ('xgb', 'rnn') THEN 'bad_model'
            WHEN model_type = 'rnn' AND seq_length < 1 THEN 'bad_length'
            WHEN ticker IS NULL OR ticker NOT IN (SELECT ticker FROM build_panel) THEN 'unknown_ticker'
            WHEN row_no IS NULL THEN 'missing_quarter'
            WHEN model_type = 'rnn' AND row_no < seq_length THEN 'short_history'
            ELSE 'ok' END AS status,
        cik, row_no, past
    FROM asked LEFT JOIN anchors USING (ticker, quarter)
)
SELECT * EXCLUDE (cik, row_no, past),
    CASE WHEN status = 'ok' THEN cik END AS cik,
    CASE WHEN status = 'ok' THEN row_no END AS row_no,
    CASE WHEN status = 'ok' THEN past[-if(model_type = 'rnn', seq_length, 1):] END AS input_quarters
FROM judged
