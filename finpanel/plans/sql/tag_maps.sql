-- The prepared facts of each statement as a map t from tag to value, with sums over tag families.
-- uses: prepare_statement_facts
SELECT stmt, adsh, qtrs, map_from_entries(list((tag, value))) AS t,
    sum(value) FILTER (tag LIKE 'TemporaryEquity%') AS temporary_sum,
    sum(value) FILTER (tag LIKE 'RedeemableNoncontrollingInterest%') AS redeemable_sum,
    sum(value) FILTER (tag LIKE 'CostOfGoodsAndService%') AS goods_and_services_sum,
    sum(value) FILTER (tag LIKE 'CostOfGoodsSold%') AS goods_sum,
    sum(value) FILTER (tag LIKE 'CostOfServices%') AS services_sum,
    bool_or(tag LIKE 'TemporaryEquity_%') AS has_temporary_parts,
    bool_or(tag LIKE 'NetCashProvidedByUsedIn%') AS has_activity
FROM prepare_statement_facts GROUP BY stmt, adsh, qtrs
