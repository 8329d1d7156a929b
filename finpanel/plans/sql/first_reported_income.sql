-- Each amount from the earliest filing that has it.
-- uses: income_periods
SELECT cik, name, sic, countryba, zipba, countryinc, former, changed, afs, fye, form, uom, ddate,
    count(*) AS filings,
    any_value(revenues ORDER BY period NULLS LAST, adsh) AS revenues,
    any_value(cost_of_revenue ORDER BY period NULLS LAST, adsh) AS cost_of_revenue,
    any_value(gross_profit ORDER BY period NULLS LAST, adsh) AS gross_profit,
    any_value(operating_expenses ORDER BY period NULLS LAST, adsh) AS operating_expenses,
    any_value(operating_income_loss ORDER BY period NULLS LAST, adsh) AS operating_income_loss,
    any_value(net_income_loss ORDER BY period NULLS LAST, adsh) AS net_income_loss
FROM income_periods GROUP BY ALL
