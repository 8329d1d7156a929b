-- The filer columns of each filing, under the company's latest name.
SELECT adsh, cik,
    first_value(name) OVER (PARTITION BY cik ORDER BY period DESC NULLS LAST, adsh DESC) AS name,
    form, fye, fy, fp, try_strptime(period::VARCHAR, '%Y%m%d')::DATE AS date, filed
FROM filing_sub
