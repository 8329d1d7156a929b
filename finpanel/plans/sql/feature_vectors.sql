-- Every panel row's feature vector under each of the two fits.
-- uses: feature_slots
SELECT purpose, cik, ticker, row_no,
    list(CASE WHEN category IS NULL THEN coalesce((number - center) / scale, 0)
        ELSE coalesce(text = category, is_fill)::DOUBLE END ORDER BY position) AS features
FROM feature_cells JOIN feature_slots USING (feature) GROUP BY purpose, cik, ticker, row_no
