-- Income statements as filed, regardless of the filing.
-- uses: income_periods
SELECT DISTINCT * EXCLUDE (adsh) FROM income_periods
