"""Standardization rules for the thirty-three cash flow items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finpanel.functions.sql import coalesce_sql, sum_or_zero, sum_or_null
from finpanel.schemas import CASH_FLOW_MEASURES
from finpanel.standardize.rules import (
    FALLBACK,
    RULE_MASK_COLUMN,
    IDENTITY,
    RENAME,
    ZERO,
    StatementRecipe,
    Rule,
    ItemSource,
    Step,
    overwrite_where,
    fill,
    fill_with_sum,
    map_items_to_tags,
    parts,
    tag,
    tag_sum,
)

CLOSING_BALANCE = Rule(
    "closing_balance",
    "MAIN",
    "Gives a duration the cash balance at the end of its filing's period.",
)
TOTAL_ONLY = Rule(
    "lone", "POST", "Attributes a total without parts to continuing operations."
)
MISCLASSIFIED_TOTAL = Rule(
    "mix_up",
    "PRE",
    "Moves a total that only covers continuing operations to that item.",
)

ACTIVITIES = ("operating", "financing", "investing")
_DIRECT_MAPPED_DETAILS = (
    "depreciation_depletion_and_amortization",
    "deferred_income_tax_expense_benefit",
    "share_based_compensation",
    "increase_decrease_in_accounts_payable",
    "increase_decrease_in_accrued_liabilities",
    "interest_paid_net",
    "income_taxes_paid_net",
    "payments_to_acquire_property_plant_and_equipment",
    "proceeds_from_sale_of_property_plant_and_equipment",
    "payments_to_acquire_investments",
    "proceeds_from_sale_of_investments",
    "payments_to_acquire_businesses_net_of_cash_acquired",
    "proceeds_from_divestiture_of_businesses_net_of_cash_divested",
    "payments_to_acquire_intangible_assets",
    "proceeds_from_sale_of_intangible_assets",
    "proceeds_from_issuance_of_common_stock",
    "proceeds_from_stock_options_exercised",
    "payments_for_repurchase_of_common_stock",
    "proceeds_from_issuance_of_debt",
    "repayments_of_debt",
    "payments_of_dividends",
)
DETAIL_MEASURES = (*_DIRECT_MAPPED_DETAILS, "closing_cash")

# Taxonomy tags for each item, in priority order.
_EXCHANGE_EFFECT = tag(
    "EffectOfExchangeRateOnCashCashEquivalentsRestrictedCashAndRestrictedCashEquivalentsIncludingDisposalGroupAndDiscontinuedOperations"
)
_OTHER_EXCHANGE_EFFECT = tag(
    "EffectOfExchangeRateOnCashCashEquivalentsRestrictedCashAndRestrictedCashEquivalents",
    "EffectOfExchangeRateOnCashAndCashEquivalents",
    "EffectOfExchangeRateOnCash",
)
_DISPOSAL_EXCHANGE_EFFECT = tag(
    "EffectOfExchangeRateOnCashCashEquivalentsRestrictedCashAndRestrictedCashEquivalentsDisposalGroupIncludingDiscontinuedOperations"
)
_EXCHANGE_EFFECT_PARTS = sum_or_null(
    tag(
        "EffectOfExchangeRateOnCashAndCashEquivalentsContinuingOperations",
        "EffectOfExchangeRateOnCashContinuingOperations",
    ),
    tag(
        "EffectOfExchangeRateOnCashAndCashEquivalentsDiscontinuedOperations",
        "EffectOfExchangeRateOnCashDiscontinuedOperations",
    ),
)
_CASH_CHANGE = tag(
    "CashCashEquivalentsRestrictedCashAndRestrictedCashEquivalentsPeriodIncreaseDecreaseIncludingExchangeRateEffect"
)
_NARROWER_CASH_CHANGE = tag(
    "CashAndCashEquivalentsPeriodIncreaseDecrease", "CashPeriodIncreaseDecrease"
)
_CASH_BALANCE = tag(
    "CashCashEquivalentsRestrictedCashAndRestrictedCashEquivalentsIncludingDisposalGroupAndDiscontinuedOperations"
)
_NARROWER_CASH_BALANCE = tag(
    "CashCashEquivalentsRestrictedCashAndRestrictedCashEquivalentsDisposalGroupIncludingDiscontinuedOperations",
    "CashCashEquivalentsRestrictedCashAndRestrictedCashEquivalents",
    "CashAndCashEquivalentsAtCarryingValueIncludingDiscontinuedOperations",
    "CashAndCashEquivalentsAtCarryingValue",
    "CashAndDueFromBanks",
    "Cash",
)
_AMORTIZATION = coalesce_sql(
    tag("Amortization"),
    tag_sum(
        "AmortizationOfIntangibleAssets",
        "AmortizationOfDeferredCharges",
        "AmortizationOfFinancingCosts",
    ),
)
_DEPRECIATION_PARTS = sum_or_null(
    coalesce_sql(
        tag("DepreciationAndAmortization"),
        sum_or_null(tag("Depreciation"), _AMORTIZATION),
    ),
    tag("Depletion"),
)
_INVESTMENT_SALE_PARTS = tag_sum(
    "ProceedsFromSaleOfAvailableForSaleSecurities",
    "ProceedsFromSaleOfTradingSecurities",
    "ProceedsFromSaleOfEquitySecurities",
    "ProceedsFromSaleOfDebtSecurities",
    "ProceedsFromSaleAndMaturityOfOtherInvestments",
    "ProceedsFromMaturitiesPrepaymentsAndCallsOfAvailableForSaleSecurities",
    "ProceedsFromSaleOfInvestmentsInAffiliates",
    "ProceedsFromSaleOfHeldToMaturitySecurities",
)
_DIVIDEND_PARTS = tag_sum(
    "PaymentsOfDividendsCommonStock",
    "PaymentsOfDividendsPreferredStockAndPreferenceStock",
    "PaymentsOfDividendsMinorityInterest",
)


def _build_activity_expressions(activity: str) -> dict[str, str]:
    activity_name = f"{activity.title()}Activities"
    total = tag(f"NetCashProvidedByUsedIn{activity_name}")
    continuing = tag(f"NetCashProvidedByUsedIn{activity_name}ContinuingOperations")
    discontinued = tag(
        f"CashProvidedByUsedIn{activity_name}DiscontinuedOperations",
        f"CashProvidedByUsedInDiscontinuedOperations{activity_name}",
    )
    return {
        f"{activity}_total": total,
        f"{activity}_continuing": continuing,
        f"{activity}_discontinued": discontinued,
        # Amount omitted from the total if the filer used the total's tag for continuing operations only.
        f"{activity}_suspect": f"IF({total} IS NOT NULL AND {continuing} IS NULL, {discontinued}, NULL)",
    }


_TAG_EXPRESSIONS = {
    "has_activity": "bool_or(startswith(tag, 'NetCashProvidedByUsedIn'))",
    **{
        name: sql
        for activity in ACTIVITIES
        for name, sql in _build_activity_expressions(activity).items()
    },
    "exchange_effect": _EXCHANGE_EFFECT,
    "cash_change": _CASH_CHANGE,
    **map_items_to_tags(*_DIRECT_MAPPED_DETAILS),
    "closing_cash": "double(NULL)",
    "whole_balance": _CASH_BALANCE,
    "any_balance": coalesce_sql(_CASH_BALANCE, _NARROWER_CASH_BALANCE),
}
_SOURCES = {
    "exchange_effect": [
        ItemSource(
            RENAME,
            f"IF({_DISPOSAL_EXCHANGE_EFFECT} IS NULL, {_OTHER_EXCHANGE_EFFECT}, NULL)",
        ),
        *parts(
            coalesce_sql(
                sum_or_null(_OTHER_EXCHANGE_EFFECT, _DISPOSAL_EXCHANGE_EFFECT),
                _EXCHANGE_EFFECT_PARTS,
            )
        ),
    ],
    "cash_change": [ItemSource(FALLBACK, _NARROWER_CASH_CHANGE)],
    "depreciation_depletion_and_amortization": parts(_DEPRECIATION_PARTS),
    "proceeds_from_sale_of_investments": parts(_INVESTMENT_SALE_PARTS),
    "payments_of_dividends": parts(_DIVIDEND_PARTS),
}

_TOTAL_CASH_FLOW = (
    "(operating_total + financing_total + investing_total + exchange_effect)"
)
_TOTALS_OMIT_DISCONTINUED = (
    f"cash_change != {_TOTAL_CASH_FLOW} AND cash_change = {_TOTAL_CASH_FLOW}"
    f" + {sum_or_zero(*(f'{activity}_suspect' for activity in ACTIVITIES))}"
)


def _reconcile_activity(activity: str) -> list[Step]:
    total, continuing, discontinued = (
        f"{activity}_{suffix}" for suffix in ("total", "continuing", "discontinued")
    )
    residuals = {
        continuing: f"{total} - {discontinued}",
        discontinued: f"{total} - {continuing}",
    }
    return [
        fill_with_sum(total, continuing, discontinued),
        fill(IDENTITY, **residuals),
        fill(TOTAL_ONLY, **{continuing: total}),
        fill(ZERO, **dict.fromkeys([total, continuing, discontinued], "0D")),
    ]


def _fix_misclassified_total(activity: str) -> Step:
    total = f"{activity}_total"
    omitted_amount = f"{activity}_suspect"
    values = {f"{activity}_continuing": total, total: f"{total} + {omitted_amount}"}
    return overwrite_where(
        MISCLASSIFIED_TOTAL,
        f"{omitted_amount} IS NOT NULL AND {_TOTALS_OMIT_DISCONTINUED}",
        **values,
    )


def _attach_closing_cash() -> Step:
    """Build a step that fills ``closing_cash`` from the filing's period-end balance.

    Each window partition has at most five rows: the filing's balances, and durations of one to four quarters.
    """
    balance, total_balance = (
        f"max(IF(qtrs = 0, {prefix}_balance, NULL)) OVER (PARTITION BY adsh)"
        for prefix in ("any", "whole")
    )
    return [
        *fill(CLOSING_BALANCE, closing_cash=balance),
        *fill(FALLBACK, closing_cash=f"IF({total_balance} IS NULL, {balance}, NULL)"),
    ]


def _merge_steps(steps: list[Step]) -> Step:
    return [update for step in steps for update in step]


RECIPE = StatementRecipe(
    "stmt = 'CF' AND qtrs >= 0",
    _TAG_EXPRESSIONS,
    [
        _attach_closing_cash(),
        *map(_merge_steps, zip(*map(_reconcile_activity, ACTIVITIES))),
        fill(ZERO, exchange_effect="0D"),
        fill(IDENTITY, cash_change=_TOTAL_CASH_FLOW),
        _merge_steps([_fix_misclassified_total(activity) for activity in ACTIVITIES]),
    ],
    _SOURCES,
)


def derive_items(facts: DataFrame) -> DataFrame:
    """Derive one cash flow statement per filing and duration, with a bitmask of the applied rules."""
    statements = RECIPE.apply(facts, ["adsh", "qtrs"]).filter(
        "qtrs > 0 AND has_activity"
    )
    return statements.selectExpr(
        "adsh", "qtrs", *CASH_FLOW_MEASURES, *DETAIL_MEASURES, RULE_MASK_COLUMN
    )
