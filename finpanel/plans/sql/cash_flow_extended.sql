-- Complete cash flows with total proceeds and payments, for companies with sixteen of them.
-- uses: standardize_cash_flow
WITH folded AS (
    SELECT adsh, qtrs, cik, name, form, fye, fy, fp, date, filed,
        operating_continuing, financing_continuing, investing_continuing, operating_total, financing_total,
        investing_total, operating_discontinued, investing_discontinued, financing_discontinued,
        exchange_effect, cash_change,
        depreciation_depletion_and_amortization, share_based_compensation, closing_cash,
        coalesce(list_sum([*COLUMNS('^proceeds_')]), 0) AS proceeds,
        coalesce(list_sum([*COLUMNS('^(re)?payments_')]), 0) AS payments
    FROM standardize_cash_flow
)
SELECT *, count(*) OVER (PARTITION BY cik) AS company_rows
FROM folded WHERE COLUMNS(*) IS NOT NULL QUALIFY company_rows >= 16
