-- The fifteen balance-sheet items, with zero for what no rule could derive.
-- uses: balance_stages
SELECT adsh,
    coalesce(assets, 0) AS assets,
    coalesce(assets_current, 0) AS assets_current,
    coalesce(cash, 0) AS cash,
    coalesce(assets_noncurrent, 0) AS assets_noncurrent,
    coalesce(liabilities, 0) AS liabilities,
    coalesce(liabilities_current, 0) AS liabilities_current,
    coalesce(liabilities_noncurrent, 0) AS liabilities_noncurrent,
    coalesce(equity, 0) AS equity,
    coalesce(holder_equity, 0) AS holder_equity,
    coalesce(retained_earnings, 0) AS retained_earnings,
    coalesce(additional_paid_in_capital, 0) AS additional_paid_in_capital,
    coalesce(treasury_stock_value, 0) AS treasury_stock_value,
    coalesce(temporary_equity, 0) AS temporary_equity,
    coalesce(redeemable_equity, 0) AS redeemable_equity,
    coalesce(liabilities_and_equity, 0) AS liabilities_and_equity
FROM balance_stages WHERE stage = 4
