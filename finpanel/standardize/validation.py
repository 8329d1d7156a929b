"""Validate statements against accounting identities and classify the errors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from finpanel.functions.sql import explode_structs
from finpanel.operators.sets import stack

# Each identity is a total followed by the components that should sum to it.
IDENTITIES = {
    "BS": (
        ("assets", "assets_current", "assets_noncurrent"),
        ("liabilities", "liabilities_current", "liabilities_noncurrent"),
        ("assets", "liabilities", "equity"),
        ("liabilities_and_equity", "liabilities", "equity"),
    ),
    "IS": (
        ("revenues", "cost_of_revenue", "gross_profit"),
        ("gross_profit", "operating_expenses", "operating_income"),
        ("pretax_income", "income_tax", "continuing_income"),
        ("profit_loss", "continuing_income", "discontinued_income"),
        ("profit_loss", "net_income", "minority_income"),
    ),
    "CF": (
        ("operating_total", "operating_continuing", "operating_discontinued"),
        ("financing_total", "financing_continuing", "financing_discontinued"),
        ("investing_total", "investing_continuing", "investing_discontinued"),
        (
            "cash_change",
            "operating_total",
            "financing_total",
            "investing_total",
            "exchange_effect",
        ),
    ),
}

# Error classes: null term, exact match, relative error below a percentage threshold, any larger error.
UNCHECKED = -1
EXACT = 0
PERCENT_BANDS = (1, 5, 10)
FAILED = 100


def _relative_error(total: str, component_sum: str) -> str:
    return f"IF({total} = {component_sum}, 0D, try_divide(abs({total} - {component_sum}), abs({total})))"


def _error_class(total: str, component_sum: str) -> str:
    error = _relative_error(total, component_sum)
    band_clauses = " ".join(
        f"WHEN {error} < {percent / 100}D THEN {percent}" for percent in PERCENT_BANDS
    )
    return (
        f"CASE WHEN {total} = {component_sum} THEN {EXACT} WHEN {total} - {component_sum} IS NULL THEN {UNCHECKED} "
        f"{band_clauses} ELSE {FAILED} END"
    )


def _get_identity_sides(stmt: str) -> list[tuple[str, str]]:
    return [
        (total, f"({' + '.join(components)})")
        for total, *components in IDENTITIES[stmt]
    ]


def worst_class(stmt: str) -> str:
    """Return a SQL expression for the highest error class among a statement's identities."""
    return f"greatest({', '.join(_error_class(*sides) for sides in _get_identity_sides(stmt))})"


def check_identities(
    statements: Mapping[str, DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``relative_error`` and ``error_class`` for each statement row and identity."""

    def explode_identities(stmt: str) -> str:
        return explode_structs(
            f"{identity_no} AS identity_no, {total} AS total, {component_sum} AS parts"
            for identity_no, (total, component_sum) in enumerate(
                _get_identity_sides(stmt), start=1
            )
        )

    checks = stack(
        df.selectExpr(f"'{stmt}' AS stmt", *keys, explode_identities(stmt))
        for stmt, df in statements.items()
    )
    return checks.selectExpr(
        "stmt",
        *keys,
        "identity_no",
        f"{_relative_error('total', 'parts')} AS relative_error",
        f"{_error_class('total', 'parts')} AS error_class",
    )


def summarize_checks(checks: DataFrame) -> DataFrame:
    """Return the count and share of rows in each error class, per identity."""
    counts = checks.groupBy("stmt", "identity_no", "error_class").agg(
        count("*").alias("row_count")
    )
    rows_per_identity = F.sum("row_count").over(
        Window.partitionBy("stmt", "identity_no")
    )
    return counts.withColumn("share", col("row_count") / rows_per_identity)
