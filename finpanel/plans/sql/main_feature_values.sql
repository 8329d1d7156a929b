-- The values of the six features that are plotted.
-- uses: panel_numbers
SELECT feature, value FROM panel_numbers
WHERE feature IN ('revenues', 'assets', 'cash', 'liabilities', 'interest_rate', 'unemployment_rate')
    AND value IS NOT NULL
