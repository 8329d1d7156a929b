"""Helpers for null-safe, broadcast and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

MAX_BROADCAST_ROWS = 100_000


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    nullable: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join on ``keys`` and ``nullable``, using null-safe equality for the ``nullable`` columns."""
    aliases = {key: f"_right_{key}" for key in (*keys, *nullable)}
    condition = " AND ".join(
        f"{key} {'<=>' if key in nullable else '='} {alias}"
        for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def broadcast_if_small(
    df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``max_rows``. Assumes narrow rows."""
    return broadcast(df) if row_count <= max_rows else df


def join_aggregated(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame that was just aggregated by the join keys.

    Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle,
    and an aggregate on the join keys needs no further one. The rebalance hint adds it to the small side.
    """
    return df.join(aggregated_df.hint("rebalance"), list(keys), how)
