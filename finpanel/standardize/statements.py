"""Build the three standardized statements from derived items, filer metadata and a quality grade."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from finpanel.functions.dates import parse_compact_date
from finpanel.functions.sql import all_not_null, sum_or_zero
from finpanel.operators.joins import join_aggregated
from finpanel.operators.sets import stack
from finpanel.schemas import BALANCE_MEASURES, CASH_FLOW_MEASURES, INCOME_MEASURES
from finpanel.standardize import balance_sheet, cash_flow, income
from finpanel.standardize.rules import RULE_MASK_COLUMN, StatementRecipe
from finpanel.standardize.validation import FAILED, worst_class
from finpanel.storage import materialize

FILER_COLUMNS = ("cik", "name", "form", "fye", "fy", "fp", "date", "filed")
IS_YEAR_TO_DATE = "(fp = 'Q1' OR fp = 'Q2' AND qtrs = 2 OR fp = 'Q3' AND qtrs = 3 OR fp = 'FY' AND qtrs = 4)"
MIN_CASH_FLOW_HISTORY = 16


@dataclass(frozen=True)
class StatementKind:
    """Configuration for one statement type. ``grade`` and ``export_if`` are SQL expressions."""

    code: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    recipe: StatementRecipe
    derive_items: Callable[[DataFrame], DataFrame]
    grade: str
    export_if: str = "true"
    details: tuple[str, ...] = ()


BALANCE_SHEET = StatementKind(
    code="BS",
    keys=("adsh",),
    measures=BALANCE_MEASURES,
    recipe=balance_sheet.RECIPE,
    derive_items=balance_sheet.derive_items,
    grade=worst_class("BS"),
)
INCOME_STATEMENT = StatementKind(
    code="IS",
    keys=("adsh", "qtrs"),
    measures=INCOME_MEASURES,
    recipe=income.RECIPE,
    derive_items=income.derive_items,
    grade=worst_class("IS"),
    export_if=IS_YEAR_TO_DATE,
)
CASH_FLOW = StatementKind(
    code="CF",
    keys=("adsh", "qtrs"),
    measures=CASH_FLOW_MEASURES,
    details=cash_flow.DETAIL_MEASURES,
    recipe=cash_flow.RECIPE,
    derive_items=cash_flow.derive_items,
    grade=f"IF(closing_cash IS NULL, {FAILED}, {worst_class('CF')})",
)
KINDS = {kind.code: kind for kind in (BALANCE_SHEET, INCOME_STATEMENT, CASH_FLOW)}


def get_filers(filings: DataFrame) -> DataFrame:
    """Return the filer columns for each filing, using the company's latest name."""
    latest_names = filings.groupBy("cik").agg(
        expr("max_by(name, struct(period, adsh)) AS name")
    )
    dated_filings = filings.drop("name").withColumn(
        "date", parse_compact_date("period")
    )
    return join_aggregated(dated_filings, latest_names, ["cik"]).select(
        "adsh", *FILER_COLUMNS
    )


def derive_graded_items(kind: StatementKind, facts: DataFrame) -> DataFrame:
    """Derive each statement's items and ``worst_class``. Each filing is processed independently."""
    return kind.derive_items(facts).withColumn("worst_class", expr(kind.grade))


def join_filers(kind: StatementKind, items: DataFrame, filings: DataFrame) -> DataFrame:
    """Join graded items to their filer columns; ``exported`` flags the rows complete enough for the panel."""
    exported_expr = f"{all_not_null(*FILER_COLUMNS, *kind.measures)} AND {kind.export_if} AS exported"
    return items.join(get_filers(filings), "adsh").selectExpr(
        *kind.keys,
        *FILER_COLUMNS,
        *kind.measures,
        *kind.details,
        "worst_class",
        exported_expr,
        RULE_MASK_COLUMN,
    )


def standardize(
    kind: StatementKind, fact_dfs: Sequence[DataFrame], filings: DataFrame
) -> DataFrame:
    """Build statements from prepared facts, with filer columns, grade and rule mask. Rows that fail validation are kept.

    Each DataFrame in ``fact_dfs`` holds complete filings and is standardized separately, preserving any partitioning by filing.
    """
    return join_filers(
        kind, stack(derive_graded_items(kind, facts) for facts in fact_dfs), filings
    )


def get_exported_rows(kind: StatementKind, statements: DataFrame) -> DataFrame:
    """Return the exported statements in the schema of the prebuilt statement tables."""
    return statements.filter("exported").selectExpr(
        "adsh",
        *FILER_COLUMNS,
        "year(date) * 10000 + month(date) * 100 + day(date) AS ddate",
        "qtrs" if "qtrs" in kind.keys else "0 AS qtrs",
        *kind.measures,
    )


def aggregate_cash_flow_details(
    statements: DataFrame, min_rows: int = MIN_CASH_FLOW_HISTORY
) -> DataFrame:
    """Return null-free cash flow rows with total ``proceeds`` and ``payments``.

    Only companies with at least ``min_rows`` such rows are included.
    """
    proceeds_columns = [
        name for name in CASH_FLOW.details if name.startswith("proceeds_")
    ]
    payment_columns = [
        name
        for name in CASH_FLOW.details
        if name.startswith(("payments_", "repayments_"))
    ]
    with_totals = statements.selectExpr(
        *CASH_FLOW.keys,
        *FILER_COLUMNS,
        *CASH_FLOW.measures,
        "depreciation_depletion_and_amortization",
        "share_based_compensation",
        "closing_cash",
        f"{sum_or_zero(*proceeds_columns)} AS proceeds",
        f"{sum_or_zero(*payment_columns)} AS payments",
    )
    complete_rows = materialize(with_totals).dropna()
    row_counts = complete_rows.groupBy("cik").agg(count("*").alias("company_rows"))
    eligible_companies = row_counts.filter(col("company_rows") >= min_rows)
    return join_aggregated(complete_rows, eligible_companies, ["cik"]).selectExpr(
        *with_totals.columns, "company_rows"
    )
