-- Balance sheets by their number of correcting and deriving rules.
-- uses: balance_rule_trace, balance_sheet_items
WITH applied AS (
    SELECT adsh, (count(*) FILTER (phase IN ('PRE', 'MAIN')))::INT AS rules_applied
    FROM balance_sheet_items LEFT JOIN balance_rule_trace USING (adsh) GROUP BY adsh
)
SELECT rules_applied, count(*) AS filings FROM applied GROUP BY rules_applied
