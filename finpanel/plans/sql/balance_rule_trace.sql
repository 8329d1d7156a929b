-- The rule that set each item, told by the first stage at which the item has a value.
-- uses: balance_stages
WITH cells AS (
    SELECT * FROM balance_stages
    UNPIVOT INCLUDE NULLS (amount FOR item IN (COLUMNS(* EXCLUDE (stage, adsh, debt, mixed_up))))
), origins AS (
    SELECT adsh, item, mixed_up, coalesce(min(stage) FILTER (amount IS NOT NULL), 5) AS stage
    FROM cells GROUP BY ALL
), marks AS (
    SELECT adsh, item, ['identity', 'debt', 'identity', 'lone', 'zero'][stage] AS rule FROM origins WHERE stage > 0
    UNION ALL SELECT adsh, item, 'sum' FROM origins WHERE stage = 0 AND item = 'equity'
    UNION ALL SELECT adsh, item, 'swap' FROM origins WHERE mixed_up AND item IN ('assets', 'assets_noncurrent')
    UNION ALL
    SELECT adsh, item, 'rename' FROM origins JOIN tag_maps USING (adsh)
    WHERE stmt = 'BS' AND qtrs = 0 AND stage = 0 AND (
        item IN ('retained_earnings', 'liabilities_and_equity', 'holder_equity', 'redeemable_equity')
        OR item = 'assets' AND t['Assets'] IS NULL
        OR item = 'cash' AND t['CashAndCashEquivalentsAtCarryingValue'] IS NOT NULL
        OR item = 'temporary_equity' AND has_temporary_parts)
)
SELECT adsh, rule, item,
    CASE WHEN rule = 'swap' THEN 'PRE' WHEN rule IN ('lone', 'zero') THEN 'POST' ELSE 'MAIN' END AS phase
FROM marks
