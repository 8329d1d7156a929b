-- One dollar value per statement, filing, duration and tag, with the expected sign.
-- uses: fact_store_build
WITH firsts AS (
    SELECT stmt, adsh, qtrs, tag, value AS filed_value,
        count(*) OVER (PARTITION BY stmt, adsh, qtrs, tag) - 1 AS duplicates
    FROM fact_store_build WHERE uom = 'USD' AND value IS NOT NULL AND NOT (stmt = 'CF' AND qtrs > 4)
    QUALIFY row_number() OVER (PARTITION BY stmt, adsh, qtrs, tag ORDER BY report, line, value) = 1
)
SELECT stmt, adsh, qtrs, tag,
    CASE
        WHEN stmt = 'IS' AND tag LIKE 'CostOf%' THEN abs(filed_value)
        WHEN stmt = 'CF' AND tag IN (
            'AmortizationOfDeferredCharges', 'AmortizationOfFinancingCosts', 'AmortizationOfIntangibleAssets',
            'Depletion', 'Depreciation', 'DepreciationAndAmortization', 'DepreciationDepletionAndAmortization',
            'ProceedsFromDivestitureOfBusinessesNetOfCashDivested', 'ProceedsFromIssuanceOfCommonStock',
            'ProceedsFromIssuanceOfDebt', 'ProceedsFromMaturitiesPrepaymentsAndCallsOfAvailableForSaleSecurities',
            'ProceedsFromSaleAndMaturityOfOtherInvestments', 'ProceedsFromSaleOfAvailableForSaleSecurities',
            'ProceedsFromSaleOfHeldToMaturitySecurities', 'ProceedsFromSaleOfIntangibleAssets',
            'ProceedsFromSaleOfPropertyPlantAndEquipment', 'ProceedsFromStockOptionsExercised'
        ) THEN abs(filed_value)
        WHEN stmt = 'CF' AND tag IN (
            'PaymentsForRepurchaseOfCommonStock', 'PaymentsOfDividends', 'PaymentsOfDividendsCommonStock',
            'PaymentsOfDividendsMinorityInterest', 'PaymentsOfDividendsPreferredStockAndPreferenceStock',
            'PaymentsToAcquireBusinessesNetOfCashAcquired', 'PaymentsToAcquireIntangibleAssets',
            'PaymentsToAcquireInvestments', 'PaymentsToAcquirePropertyPlantAndEquipment', 'RepaymentsOfDebt'
        ) THEN -abs(filed_value)
        ELSE filed_value
    END AS value,
    value != filed_value AS sign_changed, duplicates
FROM firsts
