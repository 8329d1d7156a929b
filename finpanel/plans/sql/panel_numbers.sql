-- One row per numeric cell of the panel, nulls included.
-- uses: build_panel
SELECT cik, ticker, row_no, feature, value FROM build_panel
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    assets, assets_current, cash, assets_noncurrent, liabilities, liabilities_current,
    liabilities_noncurrent, equity, holder_equity, retained_earnings, additional_paid_in_capital,
    treasury_stock_value, temporary_equity, redeemable_equity, liabilities_and_equity, revenues,
    cost_of_revenue, gross_profit, operating_expenses, operating_income, pretax_income, income_tax,
    continuing_income, discontinued_income, profit_loss, minority_income, net_income, operating_continuing,
    financing_continuing, investing_continuing, operating_total, financing_total, investing_total,
    operating_discontinued, investing_discontinued, financing_discontinued, exchange_effect, cash_change,
    gdp, interest_rate, unemployment_rate, median_cpi, market_cap))
