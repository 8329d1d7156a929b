"""Standardization rules for the twelve income statement items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finpanel.functions.sql import coalesce_sql, sum_or_null
from finpanel.schemas import INCOME_MEASURES
from finpanel.standardize.rules import (
    FALLBACK,
    RULE_MASK_COLUMN,
    IDENTITY,
    PART,
    RENAME,
    SUM,
    ZERO,
    StatementRecipe,
    Rule,
    ItemSource,
    complete_identity,
    overwrite_where,
    tag_prefix_sum,
    fill,
    map_items_to_tags,
    parts,
    tag,
    tag_sum,
    count_tags_used,
)

NET_OF_TAX = Rule(
    "net_of_tax",
    "MAIN",
    "Subtracts excise and sales taxes from revenues that include them.",
)
SIGN_FLIP = Rule(
    "sign",
    "POST",
    "Negates tax or minority interest that only adds up with the other sign.",
)
COPY_SUBTOTAL = Rule(
    "carry",
    "POST",
    "Copies the neighbouring subtotal where nothing lies between the two.",
)

# Taxonomy tags for each item, in priority order.
_GROSS_CONTRACT_REVENUE = tag("RevenueFromContractWithCustomerIncludingAssessedTax")
_SOURCES = {
    "revenues": [
        ItemSource(RENAME, tag("SalesRevenueNet")),
        *parts(
            sum_or_null(
                tag("SalesRevenueGoodsNet", "SalesRevenueGoodsGross"),
                tag("SalesRevenueServicesNet", "SalesRevenueServicesGross"),
                tag("OtherSalesRevenueNet"),
            )
        ),
        ItemSource(RENAME, tag("RevenueFromContractWithCustomerExcludingAssessedTax")),
        ItemSource(
            NET_OF_TAX, f"{_GROSS_CONTRACT_REVENUE} - {tag('ExciseAndSalesTaxes')}"
        ),
        ItemSource(
            FALLBACK,
            coalesce_sql(
                _GROSS_CONTRACT_REVENUE, tag("RevenuesExcludingInterestAndDividends")
            ),
        ),
        *parts(
            tag_sum(
                "RegulatedAndUnregulatedOperatingRevenue",
                "HealthCareOrganizationPatientServiceRevenue",
                "ContractsRevenue",
                "RevenueOilAndGasServices",
            )
        ),
        ItemSource(FALLBACK, tag("InvestmentIncomeInterest")),
    ],
    "cost_of_revenue": [
        ItemSource(RENAME, tag("CostOfGoodsAndServicesSold")),
        *parts(tag_prefix_sum("CostOfGoodsAndService")),
        *parts(
            sum_or_null(
                coalesce_sql(tag("CostOfGoodsSold"), tag_prefix_sum("CostOfGoodsSold")),
                coalesce_sql(tag("CostOfServices"), tag_prefix_sum("CostOfServices")),
            )
        ),
    ],
    "discontinued_income": [
        ItemSource(
            FALLBACK,
            tag(
                "IncomeLossFromDiscontinuedOperationsNetOfTaxAttributableToReportingEntity"
            ),
        )
    ],
}
_ITEMIZED_EXPENSES = tag_sum(
    "SellingGeneralAndAdministrativeExpense",
    "GeneralAndAdministrativeExpense",
    "ResearchAndDevelopmentExpense",
    "SellingAndMarketingExpense",
)
_OPERATING_EXPRESSIONS = {
    **map_items_to_tags(
        "revenues", "cost_of_revenue", "gross_profit", "operating_expenses"
    ),
    "operating_income": tag("OperatingIncomeLoss"),
    "investment_income": tag(
        "GrossInvestmentIncomeOperating", "InterestAndDividendIncomeOperating"
    ),
    "itemized_expenses": _ITEMIZED_EXPENSES,
    "expense_items": count_tags_used(_ITEMIZED_EXPENSES),
}
_NET_EXPRESSIONS = {
    "pretax_income": tag(
        "IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest"
    ),
    "before_equity_method": tag(
        "IncomeLossFromContinuingOperationsBeforeIncomeTaxesMinorityInterestAndIncomeLossFromEquityMethodInvestments"
    ),
    "equity_method_income": tag("IncomeLossFromEquityMethodInvestments"),
    "income_tax": tag("IncomeTaxExpenseBenefit"),
    "deferred_tax": tag("DeferredIncomeTaxExpenseBenefit"),
    "continuing_income": tag(
        "IncomeLossFromContinuingOperationsIncludingPortionAttributableToNoncontrollingInterest"
    ),
    "discontinued_income": tag("IncomeLossFromDiscontinuedOperationsNetOfTax"),
    "profit_loss": tag("ProfitLoss"),
    "minority_income": tag("NetIncomeLossAttributableToNoncontrollingInterest"),
    "net_income": tag("NetIncomeLoss"),
    "owners_income": tag(
        "NetIncomeLossAvailableToCommonStockholdersBasic",
        "NetIncomeLossAllocatedToLimitedPartners",
    ),
    "broader_income": tag(
        "ProfitLossIncludingRedeemableNonControllingInterest",
        "OtherComprehensiveIncomeLossNetOfTax",
        "ComprehensiveIncomeNetOfTax",
        "IncomeLossAttributableToParent",
        "NetInvestmentIncome",
    ),
}

_OPERATING_STEPS = [
    complete_identity("revenues", "cost_of_revenue", "gross_profit"),
    fill(FALLBACK, gross_profit="investment_income"),
    fill(IDENTITY, operating_expenses="gross_profit - operating_income"),
    [
        *fill(SUM, operating_expenses="IF(expense_items > 1, itemized_expenses, NULL)"),
        *fill(
            PART, operating_expenses="IF(expense_items = 1, itemized_expenses, NULL)"
        ),
    ],
    fill(IDENTITY, gross_profit="operating_income + coalesce(operating_expenses, 0D)"),
    fill(COPY_SUBTOTAL, revenues="gross_profit", gross_profit="revenues"),
    fill(
        IDENTITY,
        cost_of_revenue="revenues - gross_profit",
        operating_income="gross_profit - operating_expenses",
        operating_expenses="gross_profit - operating_income",
    ),
]
_NET_STEPS = [
    [
        *overwrite_where(
            SUM,
            "income_tax + deferred_tax IS NOT NULL",
            income_tax="income_tax + deferred_tax",
        ),
        *fill(PART, income_tax="deferred_tax"),
        *fill(SUM, pretax_income="before_equity_method + equity_method_income"),
        *fill(
            PART,
            pretax_income="IF(equity_method_income IS NULL, before_equity_method, NULL)",
        ),
    ],
    [
        *fill(IDENTITY, pretax_income="continuing_income + income_tax"),
        *fill(IDENTITY, continuing_income="pretax_income - income_tax"),
        *fill(ZERO, discontinued_income="0D"),
    ],
    fill(IDENTITY, profit_loss="continuing_income + discontinued_income"),
    [
        *fill(COPY_SUBTOTAL, profit_loss="net_income"),
        *fill(FALLBACK, net_income="owners_income"),
    ],
    fill(COPY_SUBTOTAL, net_income="profit_loss"),
    fill(FALLBACK, net_income="broader_income"),
    [
        *overwrite_where(
            SIGN_FLIP,
            "income_tax != 0 AND pretax_income + income_tax = profit_loss",
            income_tax="-income_tax",
        ),
        *overwrite_where(
            SIGN_FLIP,
            "minority_income != 0 AND profit_loss + minority_income = net_income",
            minority_income="-minority_income",
        ),
    ],
    fill(COPY_SUBTOTAL, continuing_income="profit_loss"),
    fill(
        COPY_SUBTOTAL,
        pretax_income="continuing_income",
        continuing_income="pretax_income",
    ),
    fill(
        IDENTITY,
        income_tax="pretax_income - continuing_income",
        profit_loss="continuing_income + discontinued_income",
    ),
    fill(COPY_SUBTOTAL, net_income="profit_loss"),
    fill(IDENTITY, minority_income="profit_loss - net_income"),
]

RECIPE = StatementRecipe(
    "stmt = 'IS' AND qtrs > 0",
    {**_OPERATING_EXPRESSIONS, **_NET_EXPRESSIONS},
    [*_OPERATING_STEPS, *_NET_STEPS],
    _SOURCES,
)


def derive_items(facts: DataFrame) -> DataFrame:
    """Derive one income statement per filing and duration, with a bitmask of the applied rules."""
    return RECIPE.apply(facts, ["adsh", "qtrs"]).selectExpr(
        "adsh", "qtrs", *INCOME_MEASURES, RULE_MASK_COLUMN
    )
