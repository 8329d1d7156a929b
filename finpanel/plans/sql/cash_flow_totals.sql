-- The three activities with their parts, the exchange effect and the change in cash.
-- uses: tag_maps
WITH statements AS (
    SELECT adsh, qtrs, t, unnest(['Operating', 'Financing', 'Investing']) AS activity,
        coalesce(
            t['EffectOfExchangeRateOnCashCashEquivalentsRestrictedCashAndRestrictedCashEquivalentsIncludingDisposalGroupAndDiscontinuedOperations'],
            list_sum([
                coalesce(t['EffectOfExchangeRateOnCashCashEquivalentsRestrictedCashAndRestrictedCashEquivalents'],
                    t['EffectOfExchangeRateOnCashAndCashEquivalents'], t['EffectOfExchangeRateOnCash']),
                t['EffectOfExchangeRateOnCashCashEquivalentsRestrictedCashAndRestrictedCashEquivalentsDisposalGroupIncludingDiscontinuedOperations']]),
            list_sum([
                coalesce(t['EffectOfExchangeRateOnCashAndCashEquivalentsContinuingOperations'],
                    t['EffectOfExchangeRateOnCashContinuingOperations']),
                coalesce(t['EffectOfExchangeRateOnCashAndCashEquivalentsDiscontinuedOperations'],
                    t['EffectOfExchangeRateOnCashDiscontinuedOperations'])]),
            0) AS exchange_effect,
        coalesce(
            t['CashCashEquivalentsRestrictedCashAndRestrictedCashEquivalentsPeriodIncreaseDecreaseIncludingExchangeRateEffect'],
            t['CashAndCashEquivalentsPeriodIncreaseDecrease'], t['CashPeriodIncreaseDecrease']) AS change_0
    FROM tag_maps WHERE stmt = 'CF' AND qtrs > 0 AND has_activity
), reported AS (
    SELECT * EXCLUDE (t), t['NetCashProvidedByUsedIn' || activity || 'Activities'] AS total_0,
        t['NetCashProvidedByUsedIn' || activity || 'ActivitiesContinuingOperations'] AS continuing_0,
        coalesce(t['CashProvidedByUsedIn' || activity || 'ActivitiesDiscontinuedOperations'],
            t['CashProvidedByUsedInDiscontinuedOperations' || activity || 'Activities']) AS discontinued_0
    FROM statements
), filled AS (
    SELECT *, total_0 IS NOT NULL AND discontinued_0 IS NOT NULL AND continuing_0 IS NULL AS suspect,
        coalesce(total_0, list_sum([continuing_0, discontinued_0]), 0) AS total_1,
        coalesce(continuing_0, total_1 - discontinued_0, total_1) AS continuing_1,
        coalesce(discontinued_0, total_1 - continuing_0, 0) AS discontinued
    FROM reported
), checked AS (
    SELECT *, sum(total_1) OVER report + exchange_effect AS flows,
        sum(if(suspect, discontinued, 0)) OVER report AS shortfall
    FROM filled WINDOW report AS (PARTITION BY adsh, qtrs)
), moved AS (
    SELECT *, coalesce(change_0, flows) AS cash_change,
        suspect AND cash_change != flows AND cash_change = flows + shortfall AS mixed_up,
        if(mixed_up, total_1, continuing_1) AS continuing, if(mixed_up, total_1 + discontinued, total_1) AS total
    FROM checked
)
SELECT adsh, qtrs,
    max(continuing) FILTER (activity = 'Operating') AS operating_continuing,
    max(continuing) FILTER (activity = 'Financing') AS financing_continuing,
    max(continuing) FILTER (activity = 'Investing') AS investing_continuing,
    max(total) FILTER (activity = 'Operating') AS operating_total,
    max(total) FILTER (activity = 'Financing') AS financing_total,
    max(total) FILTER (activity = 'Investing') AS investing_total,
    max(discontinued) FILTER (activity = 'Operating') AS operating_discontinued,
    max(discontinued) FILTER (activity = 'Investing') AS investing_discontinued,
    max(discontinued) FILTER (activity = 'Financing') AS financing_discontinued,
    exchange_effect, cash_change
FROM moved GROUP BY adsh, qtrs, exchange_effect, cash_change
