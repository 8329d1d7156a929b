"""Picking rows by rank: the best per key, record holders, and slices of an ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, struct

from finpanel.operators.joins import join_aggregated
from finpanel.operators.sets import stack


def deduplicate_by_precedence(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """The row with the greatest ``precedence`` of each key, nulls lowest.

    This is an aggregate, so each task reduces its own rows before the shuffle.
    """
    others = [name for name in rows.columns if name not in (*keys, *precedence)]
    best = rows.groupBy(*keys).agg(F.max(struct(*precedence, *others)).alias("_best"))
    return best.selectExpr(
        *(name if name in keys else f"_best.{name}" for name in rows.columns)
    )


def filter_top_entities(rows: DataFrame, entity: str, measure: str) -> DataFrame:
    """All rows of the entities that reach the greatest ``measure``, with ``is_record``."""
    record = rows.select(F.max(measure)).scalar()
    flagged = rows.withColumn("is_record", coalesce(col(measure) == record, lit(False)))
    holders = flagged.filter("is_record").select(entity).distinct()
    return join_aggregated(flagged, holders, [entity], "left_semi")


def get_ordered_slices(
    rows: DataFrame, order: Sequence[str], *, ends: int, offset: int, length: int
) -> DataFrame:
    """The ``head``, ``tail`` and one ``range`` of the ordered rows, with positions from 0.

    Each is a top-k search; the table itself is never sorted.
    """
    total = rows.select(F.count("*")).scalar()

    def leading(name: str, count: int, by: Sequence) -> DataFrame:
        position = row_number().over(Window.orderBy(*by)).cast("bigint") - 1
        top = rows.orderBy(*by).limit(count)
        return top.select(
            lit(name).alias("slice"), position.alias("position"), *rows.columns
        )

    tail = leading("tail", ends, [desc(name) for name in order])
    return stack(
        [
            leading("head", ends, order),
            tail.withColumn("position", total - 1 - col("position")),
            leading("range", offset + length, order).filter(col("position") >= offset),
        ]
    )
