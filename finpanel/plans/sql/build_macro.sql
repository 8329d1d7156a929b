-- The filled months from 2010 on.
-- uses: filled_macro_months
SELECT * FROM filled_macro_months WHERE year(date) >= 2010
