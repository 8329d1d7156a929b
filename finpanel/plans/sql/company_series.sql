-- Each company's complete income rows, numbered, for companies with at least six.
-- uses: build_financials
SELECT cik, date, revenues, gross_profit, profit_loss, net_income,
    row_number() OVER (PARTITION BY cik ORDER BY date, revenues, gross_profit, profit_loss, net_income) AS place,
    count(*) OVER (PARTITION BY cik) AS n
FROM build_financials WHERE revenues + gross_profit + profit_loss + net_income IS NOT NULL QUALIFY n >= 6
