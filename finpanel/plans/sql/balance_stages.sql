-- Every balance sheet after each group of rules.
-- uses: tag_maps
WITH started AS (
    SELECT adsh, coalesce(t['LongTermDebtNoncurrent'], t['LongTermDebt']) AS debt,
        coalesce(t['Assets'], t['AssetsNet']) AS assets, t['AssetsCurrent'] AS assets_current,
        coalesce(t['CashAndCashEquivalentsAtCarryingValue'], t['Cash']) AS cash,
        t['AssetsNoncurrent'] AS assets_noncurrent, t['Liabilities'] AS liabilities,
        t['LiabilitiesCurrent'] AS liabilities_current, t['LiabilitiesNoncurrent'] AS liabilities_noncurrent,
        coalesce(t['StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest'],
            t['StockholdersEquity'], t['PartnersCapital']) AS holder_equity,
        list_sum([holder_equity, temporary_sum, redeemable_sum]) AS equity,
        t['RetainedEarningsAccumulatedDeficit'] AS retained_earnings,
        t['AdditionalPaidInCapital'] AS additional_paid_in_capital, t['TreasuryStockValue'] AS treasury_stock_value,
        temporary_sum AS temporary_equity, redeemable_sum AS redeemable_equity,
        t['LiabilitiesAndStockholdersEquity'] AS liabilities_and_equity,
        coalesce(assets_current > 0 AND assets_noncurrent = assets + assets_current, false) AS mixed_up
    FROM tag_maps WHERE stmt = 'BS' AND qtrs = 0
), swapped AS (
    SELECT * REPLACE (
        if(mixed_up, assets_noncurrent, assets) AS assets,
        if(mixed_up, assets, assets_noncurrent) AS assets_noncurrent) FROM started
), first_parts AS (
    SELECT * REPLACE (
        coalesce(assets, assets_current + assets_noncurrent) AS assets,
        coalesce(assets_current, assets - assets_noncurrent) AS assets_current,
        coalesce(assets_noncurrent, assets - assets_current) AS assets_noncurrent,
        coalesce(liabilities, liabilities_current + liabilities_noncurrent) AS liabilities,
        coalesce(liabilities_current, liabilities - liabilities_noncurrent) AS liabilities_current,
        coalesce(liabilities_noncurrent, liabilities - liabilities_current) AS liabilities_noncurrent)
    FROM swapped
), first_sides AS (
    SELECT * REPLACE (
        coalesce(assets, liabilities + equity) AS assets,
        coalesce(liabilities, assets - equity) AS liabilities,
        coalesce(equity, assets - liabilities) AS equity)
    FROM first_parts
), first_sources AS (
    SELECT * REPLACE (
        coalesce(liabilities_and_equity, liabilities + equity) AS liabilities_and_equity,
        coalesce(liabilities, liabilities_and_equity - equity) AS liabilities,
        coalesce(equity, liabilities_and_equity - liabilities) AS equity)
    FROM first_sides
), with_debt AS (
    SELECT * REPLACE (coalesce(liabilities_noncurrent, debt) AS liabilities_noncurrent) FROM first_sources
), second_parts AS (
    SELECT * REPLACE (
        coalesce(assets, assets_current + assets_noncurrent) AS assets,
        coalesce(assets_current, assets - assets_noncurrent) AS assets_current,
        coalesce(assets_noncurrent, assets - assets_current) AS assets_noncurrent,
        coalesce(liabilities, liabilities_current + liabilities_noncurrent) AS liabilities,
        coalesce(liabilities_current, liabilities - liabilities_noncurrent) AS liabilities_current,
        coalesce(liabilities_noncurrent, liabilities - liabilities_current) AS liabilities_noncurrent)
    FROM with_debt
), second_sides AS (
    SELECT * REPLACE (
        coalesce(assets, liabilities + equity) AS assets,
        coalesce(liabilities, assets - equity) AS liabilities,
        coalesce(equity, assets - liabilities) AS equity)
    FROM second_parts
), second_sources AS (
    SELECT * REPLACE (
        coalesce(liabilities_and_equity, liabilities + equity) AS liabilities_and_equity,
        coalesce(liabilities, liabilities_and_equity - equity) AS liabilities,
        coalesce(equity, liabilities_and_equity - liabilities) AS equity)
    FROM second_sides
), with_lone AS (
    SELECT * REPLACE (
        if(list_count([assets, assets_current, assets_noncurrent]) = 1,
            coalesce(assets, assets_current, assets_noncurrent), assets) AS assets,
        if(list_count([assets, assets_current, assets_noncurrent]) = 1,
            coalesce(assets_current, assets), assets_current) AS assets_current,
        if(list_count([liabilities, liabilities_current, liabilities_noncurrent]) = 1,
            coalesce(liabilities, liabilities_current, liabilities_noncurrent), liabilities) AS liabilities,
        if(list_count([liabilities, liabilities_current, liabilities_noncurrent]) = 1,
            coalesce(liabilities_current, liabilities), liabilities_current) AS liabilities_current)
    FROM second_sources
)
SELECT 0 AS stage, * FROM swapped
UNION ALL SELECT 1, * FROM first_sources
UNION ALL SELECT 2, * FROM with_debt
UNION ALL SELECT 3, * FROM second_sources
UNION ALL SELECT 4, * FROM with_lone
