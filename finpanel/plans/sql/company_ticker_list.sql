-- The shares that ever had a market cap.
-- uses: cap_cells
SELECT cik, ticker, coalesce(bool_or(active), false) AS active FROM cap_cells GROUP BY cik, ticker
