-- The cash-flow detail items and the filing's closing cash.
-- uses: tag_maps
WITH balances AS (
    SELECT adsh, coalesce(
        t['CashCashEquivalentsRestrictedCashAndRestrictedCashEquivalentsIncludingDisposalGroupAndDiscontinuedOperations'],
        t['CashCashEquivalentsRestrictedCashAndRestrictedCashEquivalentsDisposalGroupIncludingDiscontinuedOperations'],
        t['CashCashEquivalentsRestrictedCashAndRestrictedCashEquivalents'],
        t['CashAndCashEquivalentsAtCarryingValueIncludingDiscontinuedOperations'],
        t['CashAndCashEquivalentsAtCarryingValue'], t['CashAndDueFromBanks'], t['Cash']) AS closing_cash
    FROM tag_maps WHERE stmt = 'CF' AND qtrs = 0
)
SELECT adsh, qtrs,
    coalesce(t['DepreciationDepletionAndAmortization'], list_sum([
        coalesce(t['DepreciationAndAmortization'], list_sum([
            t['Depreciation'],
            coalesce(t['Amortization'], list_sum([t['AmortizationOfIntangibleAssets'],
                t['AmortizationOfDeferredCharges'], t['AmortizationOfFinancingCosts']]))])),
        t['Depletion']])) AS depreciation_depletion_and_amortization,
    t['DeferredIncomeTaxExpenseBenefit'] AS deferred_income_tax_expense_benefit,
    t['ShareBasedCompensation'] AS share_based_compensation,
    t['IncreaseDecreaseInAccountsPayable'] AS increase_decrease_in_accounts_payable,
    t['IncreaseDecreaseInAccruedLiabilities'] AS increase_decrease_in_accrued_liabilities,
    t['InterestPaidNet'] AS interest_paid_net,
    t['IncomeTaxesPaidNet'] AS income_taxes_paid_net,
    t['PaymentsToAcquirePropertyPlantAndEquipment'] AS payments_to_acquire_property_plant_and_equipment,
    t['ProceedsFromSaleOfPropertyPlantAndEquipment'] AS proceeds_from_sale_of_property_plant_and_equipment,
    t['PaymentsToAcquireInvestments'] AS payments_to_acquire_investments,
    coalesce(t['ProceedsFromSaleOfInvestments'], list_sum([
        t['ProceedsFromSaleOfAvailableForSaleSecurities'], t['ProceedsFromSaleOfTradingSecurities'],
        t['ProceedsFromSaleOfEquitySecurities'], t['ProceedsFromSaleOfDebtSecurities'],
        t['ProceedsFromSaleAndMaturityOfOtherInvestments'],
        t['ProceedsFromMaturitiesPrepaymentsAndCallsOfAvailableForSaleSecurities'],
        t['ProceedsFromSaleOfInvestmentsInAffiliates'], t['ProceedsFromSaleOfHeldToMaturitySecurities']])
    ) AS proceeds_from_sale_of_investments,
    t['PaymentsToAcquireBusinessesNetOfCashAcquired'] AS payments_to_acquire_businesses_net_of_cash_acquired,
    t['ProceedsFromDivestitureOfBusinessesNetOfCashDivested'] AS proceeds_from_divestiture_of_businesses_net_of_cash_divested,
    t['PaymentsToAcquireIntangibleAssets'] AS payments_to_acquire_intangible_assets,
    t['ProceedsFromSaleOfIntangibleAssets'] AS proceeds_from_sale_of_intangible_assets,
    t['ProceedsFromIssuanceOfCommonStock'] AS proceeds_from_issuance_of_common_stock,
    t['ProceedsFromStockOptionsExercised'] AS proceeds_from_stock_options_exercised,
    t['PaymentsForRepurchaseOfCommonStock'] AS payments_for_repurchase_of_common_stock,
    t['ProceedsFromIssuanceOfDebt'] AS proceeds_from_issuance_of_debt,
    t['RepaymentsOfDebt'] AS repayments_of_debt,
    coalesce(t['PaymentsOfDividends'], list_sum([t['PaymentsOfDividendsCommonStock'],
        t['PaymentsOfDividendsPreferredStockAndPreferenceStock'], t['PaymentsOfDividendsMinorityInterest']])
    ) AS payments_of_dividends,
    closing_cash
FROM tag_maps LEFT JOIN balances USING (adsh) WHERE stmt = 'CF' AND qtrs > 0 AND has_activity
