-- The three statements of each filing side by side, with income as single quarters.
WITH bs AS (
    SELECT DISTINCT adsh, cik, name, fy, fp, date, filed, ddate,
        list_filter([COLUMNS(* EXCLUDE (adsh, cik, name, form, fye, fy, fp, date, filed, coreg, report, ddate, qtrs))],
            lambda amount: NOT isnan(amount))[1]
    FROM balance_sheets WHERE year(date) BETWEEN 2010 AND 2024
), year_to_date AS (
    SELECT DISTINCT adsh, cik, name, fy, fp, date, filed, ddate,
        list_filter([COLUMNS(* EXCLUDE (adsh, cik, name, form, fye, fy, fp, date, filed, coreg, report, ddate, qtrs))],
            lambda amount: NOT isnan(amount))[1]
    FROM income_statements WHERE year(date) BETWEEN 2010 AND 2024
), cf AS (
    SELECT DISTINCT adsh, cik, name, fy, fp, date, filed, ddate,
        list_filter([COLUMNS(* EXCLUDE (adsh, cik, name, form, fye, fy, fp, date, filed, coreg, report, ddate, qtrs))],
            lambda amount: NOT isnan(amount))[1]
    FROM cash_flows WHERE year(date) BETWEEN 2010 AND 2024
), with_previous AS (
    SELECT *, CASE WHEN fy IS NOT NULL THEN lag(year_to_date) OVER fiscal_year END AS previous
    FROM year_to_date
    WINDOW fiscal_year AS (
        PARTITION BY cik, fy
        ORDER BY date, filed, adsh, name, fp NULLS FIRST, ddate,
            revenues NULLS FIRST, cost_of_revenue NULLS FIRST, gross_profit NULLS FIRST,
            operating_expenses NULLS FIRST, operating_income NULLS FIRST, pretax_income NULLS FIRST,
            income_tax NULLS FIRST, continuing_income NULLS FIRST, discontinued_income NULLS FIRST,
            profit_loss NULLS FIRST, minority_income NULLS FIRST, net_income NULLS FIRST
    )
), inc AS (
    SELECT adsh, cik, name, fy, fp, date, filed, ddate,
        revenues - coalesce(previous.revenues, 0) AS revenues,
        cost_of_revenue - coalesce(previous.cost_of_revenue, 0) AS cost_of_revenue,
        gross_profit - coalesce(previous.gross_profit, 0) AS gross_profit,
        operating_expenses - coalesce(previous.operating_expenses, 0) AS operating_expenses,
        operating_income - coalesce(previous.operating_income, 0) AS operating_income,
        pretax_income - coalesce(previous.pretax_income, 0) AS pretax_income,
        income_tax - coalesce(previous.income_tax, 0) AS income_tax,
        continuing_income - coalesce(previous.continuing_income, 0) AS continuing_income,
        discontinued_income - coalesce(previous.discontinued_income, 0) AS discontinued_income,
        profit_loss - coalesce(previous.profit_loss, 0) AS profit_loss,
        minority_income - coalesce(previous.minority_income, 0) AS minority_income,
        net_income - coalesce(previous.net_income, 0) AS net_income
    FROM with_previous
)
SELECT DISTINCT bs.cik, bs.name, bs.date, year(bs.date) || '-Q' || quarter(bs.date) AS quarter,
    year(bs.date)::INT AS year,
    bs.* EXCLUDE (adsh, cik, name, fy, fp, date, filed, ddate),
    inc.* EXCLUDE (adsh, cik, name, fy, fp, date, filed, ddate),
    cf.* EXCLUDE (adsh, cik, name, fy, fp, date, filed, ddate),
    sub.afs, coalesce(left(sub.sic::VARCHAR, 2), 'na') AS sic_2d
FROM bs
JOIN inc ON (bs.adsh, bs.cik, bs.name, bs.fy, bs.fp, bs.date, bs.filed, bs.ddate)
    IS NOT DISTINCT FROM (inc.adsh, inc.cik, inc.name, inc.fy, inc.fp, inc.date, inc.filed, inc.ddate)
JOIN cf ON (bs.adsh, bs.cik, bs.name, bs.fy, bs.fp, bs.date, bs.filed, bs.ddate)
    IS NOT DISTINCT FROM (cf.adsh, cf.cik, cf.name, cf.fy, cf.fp, cf.date, cf.filed, cf.ddate)
LEFT JOIN filing_sub sub ON sub.adsh = bs.adsh
