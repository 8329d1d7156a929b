-- Financials, economic series and market caps of the companies with complete, long histories.
-- uses: build_financials, build_macro, build_market_cap
WITH complete_years AS (
    SELECT f.*, m.* EXCLUDE (date), c.* EXCLUDE (cik, date, quarter)
    FROM build_financials f
    LEFT JOIN build_macro m ON m.date = f.date
    JOIN build_market_cap c ON c.cik = f.cik AND c.quarter = f.quarter
    QUALIFY count(*) OVER (PARTITION BY f.cik, f.year) = 4 OR f.quarter IN ('2024-Q1', '2024-Q2')
), long_histories AS (
    SELECT DISTINCT * FROM complete_years QUALIFY count(*) OVER (PARTITION BY cik) >= 12
)
SELECT cik, ticker, (row_number() OVER history)::INT AS row_no, * EXCLUDE (cik, ticker)
FROM long_histories
WINDOW history AS (
    PARTITION BY cik, ticker
    ORDER BY date, market_cap,
        assets NULLS FIRST, assets_current NULLS FIRST, cash NULLS FIRST, assets_noncurrent NULLS FIRST,
        liabilities NULLS FIRST, liabilities_current NULLS FIRST, liabilities_noncurrent NULLS FIRST,
        equity NULLS FIRST, holder_equity NULLS FIRST, retained_earnings NULLS FIRST,
        additional_paid_in_capital NULLS FIRST, treasury_stock_value NULLS FIRST,
        temporary_equity NULLS FIRST, redeemable_equity NULLS FIRST, liabilities_and_equity NULLS FIRST,
        revenues NULLS FIRST, cost_of_revenue NULLS FIRST, gross_profit NULLS FIRST,
        operating_expenses NULLS FIRST, operating_income NULLS FIRST, pretax_income NULLS FIRST,
        income_tax NULLS FIRST, continuing_income NULLS FIRST, discontinued_income NULLS FIRST,
        profit_loss NULLS FIRST, minority_income NULLS FIRST, net_income NULLS FIRST,
        operating_continuing NULLS FIRST, financing_continuing NULLS FIRST,
        investing_continuing NULLS FIRST, operating_total NULLS FIRST, financing_total NULLS FIRST,
        investing_total NULLS FIRST, operating_discontinued NULLS FIRST, investing_discontinued NULLS FIRST,
        financing_discontinued NULLS FIRST, exchange_effect NULLS FIRST, cash_change NULLS FIRST,
        name, afs NULLS FIRST, sic_2d,
        mc_qtr_growth NULLS FIRST, mc_yr_growth NULLS FIRST, mc_2yr_growth NULLS FIRST
)
