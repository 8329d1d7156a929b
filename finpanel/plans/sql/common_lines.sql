-- The valued lines of known filings whose tag is common for their statement.
-- uses: frequent_tags
SELECT v.* FROM valued_lines v JOIN frequent_tags USING (stmt, tag) WHERE common AND cik IS NOT NULL
