-- The newest panel row of each ticker.
-- uses: build_panel
SELECT ticker, cik, date, name, market_cap, revenues, gross_profit,
    profit_loss AS net_income, operating_total AS operating_cash_flow
FROM build_panel
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, cik DESC, row_no DESC) = 1
