-- Every pair of a statement line and a main fact with its tag.
-- uses: statement_lines_export, main_facts
SELECT * FROM statement_lines_export JOIN main_facts USING (adsh, tag, version)
