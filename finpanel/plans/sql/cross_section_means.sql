-- Market-wide means per report date, filled forward.
-- uses: build_financials
SELECT date, count(*) AS row_count,
    last_value(avg(revenues) IGNORE NULLS) OVER (ORDER BY date) AS revenues,
    last_value(avg(gross_profit) IGNORE NULLS) OVER (ORDER BY date) AS gross_profit,
    last_value(avg(profit_loss) IGNORE NULLS) OVER (ORDER BY date) AS profit_loss,
    last_value(avg(net_income) IGNORE NULLS) OVER (ORDER BY date) AS net_income
FROM build_financials GROUP BY date
