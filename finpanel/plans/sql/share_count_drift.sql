-- The spread of each ticker's share counts.
-- uses: share_info_extract
SELECT ticker, count(*) AS records, stddev_samp(shares) AS shares_stddev,
    max(stddev_samp(shares)) OVER () AS largest_stddev
FROM share_info_extract WHERE shares IS NOT NULL GROUP BY ticker HAVING count(*) >= 2
