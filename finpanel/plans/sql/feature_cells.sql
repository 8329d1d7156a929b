-- One row per panel row and feature, in feature order, holding a number or a category.
-- uses: build_panel
WITH cells AS (
    SELECT cik, ticker, row_no, feature, number
    FROM (SELECT * REPLACE (small_cap::DOUBLE AS small_cap, micro_cap::DOUBLE AS micro_cap) FROM build_panel)
    UNPIVOT INCLUDE NULLS (number FOR feature IN (
        COLUMNS(* EXCLUDE (cik, ticker, row_no, name, date, quarter, year, afs, sic_2d))))
    UNION ALL BY NAME
    SELECT cik, ticker, row_no, feature, text
    FROM (SELECT *, right(quarter, 2) AS qtr FROM build_panel)
    UNPIVOT INCLUDE NULLS (text FOR feature IN (afs, sic_2d, qtr))
)
SELECT *, list_position([
    'assets', 'assets_current', 'cash', 'assets_noncurrent', 'liabilities', 'liabilities_current',
    'liabilities_noncurrent', 'equity', 'holder_equity', 'retained_earnings', 'additional_paid_in_capital',
    'treasury_stock_value', 'temporary_equity', 'redeemable_equity', 'liabilities_and_equity', 'revenues',
    'cost_of_revenue', 'gross_profit', 'operating_expenses', 'operating_income', 'pretax_income',
    'income_tax', 'continuing_income', 'discontinued_income', 'profit_loss', 'minority_income',
    'net_income', 'operating_continuing', 'financing_continuing', 'investing_continuing', 'operating_total',
    'financing_total', 'investing_total', 'operating_discontinued', 'investing_discontinued',
    'financing_discontinued', 'exchange_effect', 'cash_change',
    'gdp', 'interest_rate', 'unemployment_rate', 'median_cpi', 'market_cap', 'small_cap', 'micro_cap',
    'afs', 'sic_2d', 'qtr'], feature) AS place
FROM cells WHERE place IS NOT NULL
