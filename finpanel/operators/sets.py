"""Helpers for unioning DataFrames and unpivoting columns into rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from finpanel.functions.sql import quoted


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def split_columns_by_type(df: DataFrame) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Return the numeric column names and the string column names."""
    numeric_columns = tuple(
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return numeric_columns, tuple(
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )


def cells(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Unpivot ``columns`` into ``place`` (the column index) and ``value`` (cast to ``data_type``), dropping nulls."""
    cast_exprs = ", ".join(
        f"CAST({quoted(column)} AS {data_type})" for column in columns
    )
    array_expr = f"CAST(array({cast_exprs}) AS array<{data_type}>)"
    return df.selectExpr(f"posexplode({array_expr}) AS (place, value)").filter(
        "value IS NOT NULL"
    )
