-- Revenues down to operating income.
-- uses: tag_maps
WITH tagged AS (
    SELECT adsh, qtrs, t,
        coalesce(t['Revenues'], t['SalesRevenueNet'],
            list_sum([coalesce(t['SalesRevenueGoodsNet'], t['SalesRevenueGoodsGross']),
                coalesce(t['SalesRevenueServicesNet'], t['SalesRevenueServicesGross']), t['OtherSalesRevenueNet']]),
            t['RevenueFromContractWithCustomerExcludingAssessedTax'],
            t['RevenueFromContractWithCustomerIncludingAssessedTax'] - coalesce(t['ExciseAndSalesTaxes'], 0),
            t['RevenuesExcludingInterestAndDividends'],
            list_sum([t['RegulatedAndUnregulatedOperatingRevenue'], t['HealthCareOrganizationPatientServiceRevenue'],
                t['ContractsRevenue'], t['RevenueOilAndGasServices']]),
            t['InvestmentIncomeInterest']) AS revenues_0,
        coalesce(t['CostOfRevenue'], t['CostOfGoodsAndServicesSold'], goods_and_services_sum,
            list_sum([coalesce(t['CostOfGoodsSold'], goods_sum), coalesce(t['CostOfServices'], services_sum)])
        ) AS cost_0,
        t['GrossProfit'] AS gross_0, t['OperatingIncomeLoss'] AS income_0
    FROM tag_maps WHERE stmt = 'IS' AND qtrs > 0
), derived AS (
    SELECT *, coalesce(revenues_0, cost_0 + gross_0) AS revenues_1, coalesce(cost_0, revenues_0 - gross_0) AS cost_1,
        coalesce(gross_0, revenues_0 - cost_0, t['GrossInvestmentIncomeOperating'],
            t['InterestAndDividendIncomeOperating']) AS gross_1,
        coalesce(t['OperatingExpenses'], gross_1 - income_0,
            list_sum([t['SellingGeneralAndAdministrativeExpense'], t['GeneralAndAdministrativeExpense'],
                t['ResearchAndDevelopmentExpense'], t['SellingAndMarketingExpense']])) AS expenses_1,
        coalesce(gross_1, CASE WHEN income_0 IS NOT NULL THEN list_sum([income_0, expenses_1]) END) AS gross_2
    FROM tagged
), carried AS (
    SELECT *, coalesce(revenues_1, gross_2) AS revenues, coalesce(gross_2, revenues) AS gross_profit,
        coalesce(income_0, gross_profit - expenses_1) AS operating_income
    FROM derived
)
SELECT adsh, qtrs, revenues, coalesce(cost_1, revenues - gross_profit) AS cost_of_revenue, gross_profit,
    coalesce(expenses_1, gross_profit - operating_income) AS operating_expenses, operating_income
FROM carried
