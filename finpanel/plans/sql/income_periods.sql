-- Income statements as filed that lack fewer than twenty common tags.
-- uses: common_lines
SELECT adsh, cik, name, sic, countryba, zipba, countryinc, former, changed, afs, fye, form, period, uom, ddate,
    ((SELECT count(*) FROM frequent_tags WHERE stmt = 'IS' AND common) - count(DISTINCT tag))::INT AS missing_tags,
    avg(value) FILTER (tag = 'Revenues') AS revenues,
    avg(value) FILTER (tag = 'CostOfRevenue') AS cost_of_revenue,
    avg(value) FILTER (tag = 'GrossProfit') AS gross_profit,
    avg(value) FILTER (tag = 'OperatingExpenses') AS operating_expenses,
    avg(value) FILTER (tag = 'OperatingIncomeLoss') AS operating_income_loss,
    avg(value) FILTER (tag = 'NetIncomeLoss') AS net_income_loss,
    coalesce(avg(value) FILTER (tag = 'SellingGeneralAndAdministrativeExpense'),
        coalesce(avg(value) FILTER (tag = 'GeneralAndAdministrativeExpense'), 0)
        + coalesce(avg(value) FILTER (tag = 'SellingAndMarketingExpense'), 0)) AS sga
FROM common_lines WHERE stmt = 'IS'
GROUP BY adsh, cik, name, sic, countryba, zipba, countryinc, former, changed, afs, fye, form, period, uom, ddate
HAVING missing_tags < 20
