-- The monthly statistics of both price sources.
-- uses: monthly_price_stats, price_file_monthly_stats
SELECT 'bars' AS source, NULL::BIGINT AS download_id, * FROM monthly_price_stats
UNION ALL SELECT 'files', * REPLACE (upper(ticker) AS ticker) FROM price_file_monthly_stats
