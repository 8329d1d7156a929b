-- Rows, repeats, gaps and distinct identifiers of the large tables.
SELECT 'filing_sub' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT cells) AS repeated_rows,
    count(*) FILTER (list_count(required) < len(required)) AS incomplete_rows,
    count(DISTINCT cik) AS companies, count(DISTINCT adsh) AS filings, NULL::BIGINT AS tags
FROM (SELECT *, [*COLUMNS(*)] AS cells, [*COLUMNS(*)] AS required
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, 'nan') FROM filing_sub))
UNION ALL
SELECT 'filing_num' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT cells) AS repeated_rows,
    count(*) FILTER (list_count(required) < len(required)) AS incomplete_rows,
    NULL::BIGINT AS companies, count(DISTINCT adsh) AS filings, count(DISTINCT tag) AS tags
FROM (SELECT *, [*COLUMNS(*)] AS cells, [*COLUMNS(* EXCLUDE (coreg, footnote))] AS required
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, 'nan') FROM filing_num))
UNION ALL
SELECT 'filing_pre' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT cells) AS repeated_rows,
    count(*) FILTER (list_count(required) < len(required)) AS incomplete_rows,
    NULL::BIGINT AS companies, count(DISTINCT adsh) AS filings, count(DISTINCT tag) AS tags
FROM (SELECT *, [*COLUMNS(*)] AS cells, [*COLUMNS(*)] AS required
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, 'nan') FROM filing_pre))
UNION ALL
SELECT 'balance_sheets' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT cells) AS repeated_rows,
    count(*) FILTER (list_count(required) < len(required)) AS incomplete_rows,
    count(DISTINCT cik) AS companies, count(DISTINCT adsh) AS filings, NULL::BIGINT AS tags
FROM (SELECT *, [*COLUMNS(*)] AS cells, [*COLUMNS(* EXCLUDE (coreg))] AS required
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, 'nan') FROM balance_sheets))
UNION ALL
SELECT 'income_statements' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT cells) AS repeated_rows,
    count(*) FILTER (list_count(required) < len(required)) AS incomplete_rows,
    count(DISTINCT cik) AS companies, count(DISTINCT adsh) AS filings, NULL::BIGINT AS tags
FROM (SELECT *, [*COLUMNS(*)] AS cells, [*COLUMNS(* EXCLUDE (coreg))] AS required
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, 'nan') FROM income_statements))
UNION ALL
SELECT 'cash_flows' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT cells) AS repeated_rows,
    count(*) FILTER (list_count(required) < len(required)) AS incomplete_rows,
    count(DISTINCT cik) AS companies, count(DISTINCT adsh) AS filings, NULL::BIGINT AS tags
FROM (SELECT *, [*COLUMNS(*)] AS cells, [*COLUMNS(* EXCLUDE (coreg))] AS required
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, 'nan') FROM cash_flows))
UNION ALL
SELECT 'price_bars' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT cells) AS repeated_rows,
    count(*) FILTER (list_count(required) < len(required)) AS incomplete_rows,
    NULL::BIGINT AS companies, NULL::BIGINT AS filings, NULL::BIGINT AS tags
FROM (SELECT *, [*COLUMNS(*)] AS cells, [*COLUMNS(*)] AS required
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, 'nan') FROM price_bars))
