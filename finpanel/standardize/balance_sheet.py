"""Standardization rules for the fifteen balance sheet items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finpanel.functions.sql import coalesce_sql
from finpanel.schemas import BALANCE_MEASURES
from finpanel.standardize.rules import (
    RULE_MASK_COLUMN,
    RENAME,
    ZERO,
    StatementRecipe,
    Rule,
    Step,
    complete_identity,
    overwrite_where,
    tag_prefix_sum,
    fill,
    fill_with_sum,
    map_items_to_tags,
    tag,
)

SWAP = Rule(
    "swap",
    "PRE",
    "Exchanges total and noncurrent assets where the filer mixed them up.",
)
DEBT = Rule(
    "debt",
    "MAIN",
    "Uses long-term debt for noncurrent liabilities that are not reported.",
)
SINGLE_AMOUNT = Rule(
    "lone",
    "POST",
    "Takes a lone part for the total, or a lone total for the current part.",
)

# Items without a same-named tag, mapped to their source tag expressions.
_RENAMED_ITEMS = {
    "retained_earnings": tag("RetainedEarningsAccumulatedDeficit"),
    "liabilities_and_equity": tag("LiabilitiesAndStockholdersEquity"),
    "holder_equity": tag(
        "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest",
        "StockholdersEquity",
        "PartnersCapital",
    ),
    "redeemable_equity": tag_prefix_sum("RedeemableNoncontrollingInterest"),
}

_TAG_EXPRESSIONS = {
    **map_items_to_tags("assets", "assets_current", "assets_noncurrent", "cash"),
    **map_items_to_tags("liabilities", "liabilities_current", "liabilities_noncurrent"),
    **map_items_to_tags(
        "additional_paid_in_capital", "treasury_stock_value", "temporary_equity"
    ),
    **{item: "double(NULL)" for item in (*_RENAMED_ITEMS, "equity")},
    **{f"tagged_{item}": expr for item, expr in _RENAMED_ITEMS.items()},
    "net_assets": tag("AssetsNet"),
    "cash_and_equivalents": tag("CashAndCashEquivalentsAtCarryingValue"),
    "temporary_equity_family": tag_prefix_sum("TemporaryEquity"),
    "has_temporary_equity_parts": "bool_or(startswith(tag, 'TemporaryEquity') AND tag != 'TemporaryEquity')",
    "long_term_debt": tag("LongTermDebtNoncurrent", "LongTermDebt"),
}

_IDENTITY_STEPS = [
    [
        *complete_identity("assets", "assets_current", "assets_noncurrent"),
        *complete_identity(
            "liabilities", "liabilities_current", "liabilities_noncurrent"
        ),
    ],
    complete_identity("assets", "liabilities", "equity"),
    complete_identity("liabilities_and_equity", "liabilities", "equity"),
]


def _fill_from_single_amount(total: str) -> Step:
    current = f"{total}_current"
    noncurrent = f"{total}_noncurrent"
    single_component = f"IF({current} IS NULL OR {noncurrent} IS NULL, {coalesce_sql(current, noncurrent)}, NULL)"
    return fill(
        SINGLE_AMOUNT,
        **{
            total: single_component,
            current: f"IF({noncurrent} IS NULL, {total}, NULL)",
        },
    )


RECIPE = StatementRecipe(
    "stmt = 'BS' AND qtrs = 0",
    _TAG_EXPRESSIONS,
    [
        [
            *fill(
                RENAME,
                assets="net_assets",
                **{item: f"tagged_{item}" for item in _RENAMED_ITEMS},
            ),
            *overwrite_where(
                RENAME, "cash_and_equivalents IS NOT NULL", cash="cash_and_equivalents"
            ),
            *overwrite_where(
                RENAME,
                "has_temporary_equity_parts",
                temporary_equity="temporary_equity_family",
            ),
        ],
        fill_with_sum(
            "equity", "holder_equity", "temporary_equity", "redeemable_equity"
        ),
        overwrite_where(
            SWAP,
            "assets_current > 0 AND assets_noncurrent = assets + assets_current",
            assets="assets_noncurrent",
            assets_noncurrent="assets",
        ),
        *_IDENTITY_STEPS,
        fill(DEBT, liabilities_noncurrent="long_term_debt"),
        *_IDENTITY_STEPS,
        [*_fill_from_single_amount("assets"), *_fill_from_single_amount("liabilities")],
        fill(ZERO, **dict.fromkeys(BALANCE_MEASURES, "0D")),
    ],
)


def derive_items(facts: DataFrame) -> DataFrame:
    """Derive one balance sheet per filing from prepared facts, with a bitmask of the applied rules."""
    return RECIPE.apply(facts, ["adsh"]).selectExpr(
        "adsh", *BALANCE_MEASURES, RULE_MASK_COLUMN
    )
