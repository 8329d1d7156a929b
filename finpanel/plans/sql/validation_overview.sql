-- Statements per identity and error class.
-- uses: validate_statements
SELECT stmt, identity_no, error_class, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY stmt, identity_no) AS share
FROM validate_statements GROUP BY stmt, identity_no, error_class
