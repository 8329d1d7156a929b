-- Which market sources know each listed ticker.
-- uses: price_batch_ingest, price_file_monthly_stats, share_info_extract
SELECT ticker,
    ticker IN (SELECT ticker FROM price_batch_ingest) AS in_bars,
    ticker IN (SELECT upper(ticker) FROM price_file_monthly_stats) AS in_price_files,
    ticker IN (SELECT ticker FROM share_info_extract) AS in_share_info,
    ticker IN (SELECT ticker FROM price_batch_ingest UNION SELECT upper(ticker) FROM price_file_monthly_stats)
        AS available
FROM (SELECT DISTINCT upper(ticker) AS ticker FROM cap_matrix WHERE ticker IS NOT NULL)
