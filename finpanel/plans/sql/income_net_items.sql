-- Pre-tax income down to net income.
-- uses: tag_maps
WITH tagged AS (
    SELECT adsh, qtrs, t,
        list_sum([t['IncomeTaxExpenseBenefit'], t['DeferredIncomeTaxExpenseBenefit']]) AS tax_0,
        t['IncomeLossFromContinuingOperationsIncludingPortionAttributableToNoncontrollingInterest'] AS continuing_0,
        coalesce(
            t['IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest'],
            t['IncomeLossFromContinuingOperationsBeforeIncomeTaxesMinorityInterestAndIncomeLossFromEquityMethodInvestments']
                + coalesce(t['IncomeLossFromEquityMethodInvestments'], 0),
            continuing_0 + tax_0) AS pretax_0,
        coalesce(t['IncomeLossFromDiscontinuedOperationsNetOfTax'],
            t['IncomeLossFromDiscontinuedOperationsNetOfTaxAttributableToReportingEntity'], 0) AS discontinued_income,
        t['NetIncomeLossAttributableToNoncontrollingInterest'] AS minority_0
    FROM tag_maps WHERE stmt = 'IS' AND qtrs > 0
), derived AS (
    SELECT *, coalesce(continuing_0, pretax_0 - tax_0) AS continuing_1,
        coalesce(t['ProfitLoss'], continuing_1 + discontinued_income, t['NetIncomeLoss']) AS profit_0,
        coalesce(t['NetIncomeLoss'], t['NetIncomeLossAvailableToCommonStockholdersBasic'],
            t['NetIncomeLossAllocatedToLimitedPartners'], profit_0,
            t['ProfitLossIncludingRedeemableNonControllingInterest'], t['OtherComprehensiveIncomeLossNetOfTax'],
            t['ComprehensiveIncomeNetOfTax'], t['IncomeLossAttributableToParent'], t['NetInvestmentIncome']) AS net_0
    FROM tagged
), carried AS (
    SELECT *, if(pretax_0 + tax_0 = profit_0, -tax_0, tax_0) AS tax_1,
        if(profit_0 + minority_0 = net_0, -minority_0, minority_0) AS minority_1,
        coalesce(continuing_1, profit_0) AS continuing_2,
        coalesce(pretax_0, continuing_2) AS pretax_income,
        coalesce(continuing_2, pretax_income) AS continuing_income,
        coalesce(profit_0, continuing_income + discontinued_income) AS profit_loss,
        coalesce(net_0, profit_loss) AS net_income
    FROM derived
)
SELECT adsh, qtrs, pretax_income, coalesce(tax_1, pretax_income - continuing_income) AS income_tax,
    continuing_income, discontinued_income, profit_loss,
    coalesce(minority_1, profit_loss - net_income) AS minority_income, net_income
FROM carried
