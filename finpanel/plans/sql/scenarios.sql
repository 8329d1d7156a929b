-- The twelve combinations of horizon, threshold and size condition.
SELECT *
FROM (VALUES ('quarter-ahead', 1), ('year-ahead', 4), ('two-years-ahead', 8)) horizons(horizon, k),
    (VALUES ('30%', 0.3::DOUBLE), ('50%', 0.5::DOUBLE)) thresholds(threshold, cut),
    (VALUES (true), (false)) sizes(small_only)
