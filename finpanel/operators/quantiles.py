"""Compute exact quantiles of many columns without collecting a large column into a single task.

Spark's ``percentile`` holds all distinct values of a column in one buffer. This module instead uses
an approximate sketch to pick cut points around the target ranks, and exact counts to find the interval
containing each rank. That interval is narrowed repeatedly until it is small enough to sort.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from finpanel.functions.sql import quoted
from finpanel.operators.ordered import get_group_limit
from finpanel.operators.sets import cells
from finpanel.session import create_small_dataframe

QUARTILES = (0.25, 0.5, 0.75)

# Number of equal-frequency slices per interval. Each narrowing pass keeps about three per target rank.
_SLICES = 2000


class _Interval(NamedTuple):
    """An open interval containing ``size`` values of the column at index ``place``, with ``below`` smaller values."""

    place: int
    low: float | None
    high: float | None
    below: int
    size: int
    ranks: list[int]


def count_non_null_values(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, int]]:
    """Return the total row count and the non-null count per column, omitting all-null columns."""
    count_exprs = [f"count({quoted(column)})" for column in columns]
    total_rows, *non_null_counts = df.selectExpr("count(*)", *count_exprs).collect()[0]
    return total_rows, {
        column: count for column, count in zip(columns, non_null_counts) if count
    }


def enclosing_ranks(size: int, probability: float) -> tuple[int, int]:
    """Return the zero-based ranks on either side of a quantile of ``size`` values."""
    position = (size - 1) * probability
    return math.floor(position), math.ceil(position)


def interpolate(
    value_at_rank: Callable[[int], float], size: int, probability: float
) -> float:
    """Return a quantile of ``size`` sorted values by linear interpolation between the two enclosing ranks."""
    lower, upper = map(value_at_rank, enclosing_ranks(size, probability))
    return (
        lower
        if lower == upper
        else lower + (upper - lower) * ((size - 1) * probability % 1)
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, list[float]]:
    """Return interpolated quantiles for each column that has non-null values. Scans ``df`` multiple times."""
    _, counts = count_non_null_values(df, columns)
    target_ranks = {
        column: [rank for p in probabilities for rank in enclosing_ranks(count, p)]
        for column, count in counts.items()
    }
    rank_values = find_values_at_ranks(df, counts, target_ranks)
    return {
        column: [
            interpolate(rank_values[column].__getitem__, count, p)
            for p in probabilities
        ]
        for column, count in counts.items()
    }


def find_values_at_ranks(
    df: DataFrame, counts: Mapping[str, int], ranks: Mapping[str, Iterable[int]]
) -> dict[str, dict[int, float]]:
    """Return each column's values at the zero-based ``ranks``, given its non-null count in ``counts``."""
    columns = list(ranks)
    values_df = cells(df, columns, "double")
    group_limit = get_group_limit(df.sparkSession)
    intervals = [
        _Interval(
            column_index, None, None, 0, counts[column], sorted(set(ranks[column]))
        )
        for column_index, column in enumerate(columns)
    ]
    resolved = []
    while oversized := [
        interval for interval in intervals if interval.size > group_limit
    ]:
        matches, subintervals = _narrow_intervals(values_df, oversized)
        resolved += matches
        intervals = [
            interval for interval in intervals if interval.size <= group_limit
        ] + subintervals
    if intervals:
        resolved += _select_ranks_by_sorting(values_df, intervals)

    result = {column: {} for column in columns}
    for column_index, rank, value in resolved:
        result[columns[column_index]][rank] = value
    return result


def _filter_to_intervals(
    values_df: DataFrame, intervals: Sequence[_Interval]
) -> DataFrame:
    """Keep the values within ``intervals``, tagged with the interval ``id``. Intervals must be few and disjoint."""
    bounds_df = create_small_dataframe(
        values_df.sparkSession,
        [
            (interval_id, *interval[:3])
            for interval_id, interval in enumerate(intervals)
        ],
        "id int, place int, low double, high double",
    )
    in_bounds = "(low IS NULL OR value > low) AND (high IS NULL OR value < high)"
    return (
        values_df.join(broadcast(bounds_df), "place")
        .filter(in_bounds)
        .select("id", "value")
    )


def _select_ranks_by_sorting(
    values_df: DataFrame, intervals: Sequence[_Interval]
) -> list[tuple]:
    """Sort each interval and select the values at its target ranks. Intervals must be within the group limit."""
    target_ranks_df = create_small_dataframe(
        values_df.sparkSession,
        [
            (interval_id, interval.place, interval.below, interval.ranks)
            for interval_id, interval in enumerate(intervals)
        ],
        "id int, place int, below bigint, ranks array<bigint>",
    )
    rank_values_expr = (
        "transform(ranks, rank -> struct(rank, sorted[int(rank - below)] AS value))"
    )
    return (
        _filter_to_intervals(values_df, intervals)
        .groupBy("id")
        .agg(expr("sort_array(collect_list(value)) AS sorted"))
        .join(broadcast(target_ranks_df), "id")
        .selectExpr("place", f"inline({rank_values_expr})")
        .collect()
    )


def _find_cut_points(
    candidates_df: DataFrame, intervals: Sequence[_Interval]
) -> dict[int, list[float]]:
    """Use approximate percentiles to pick values just below and above each interval's target ranks."""
    probabilities_expr = (
        f"array({', '.join(f'{step / _SLICES}D' for step in range(_SLICES + 1))})"
    )
    percentiles_df = candidates_df.groupBy("id").agg(
        expr(f"percentile_approx(value, {probabilities_expr}, {2 * _SLICES})")
    )
    cut_points = {}
    for interval_id, percentiles in percentiles_df.collect():
        interval = intervals[interval_id]
        slice_indices = [
            (rank - interval.below) * _SLICES // interval.size
            for rank in interval.ranks
        ]
        edges = [max(i - 1, 0) for i in slice_indices] + [
            min(i + 2, _SLICES) for i in slice_indices
        ]
        cut_points[interval_id] = sorted({percentiles[edge] for edge in edges})
    return cut_points


def _narrow_intervals(
    values_df: DataFrame, intervals: Sequence[_Interval]
) -> tuple[list[tuple], list[_Interval]]:
    """Split intervals at cut points, returning the ranks that match a cut point and subintervals for the rest."""
    candidates_df = _filter_to_intervals(values_df, intervals)
    cut_points = _find_cut_points(candidates_df, intervals)
    # Even buckets hold values between cut points; odd buckets hold values equal to a cut point.
    bucket_expr = " + ".join(
        f"CASE WHEN value > get(cuts, {i}) THEN 2 WHEN value = get(cuts, {i}) THEN 1 ELSE 0 END"
        for i in range(max(map(len, cut_points.values())))
    )
    cut_points_df = create_small_dataframe(
        values_df.sparkSession, cut_points.items(), "id int, cuts array<double>"
    )
    bucket_counts = (
        candidates_df.join(broadcast(cut_points_df), "id")
        .groupBy("id", expr(bucket_expr))
        .count()
        .collect()
    )

    matches = []
    subintervals = []
    cumulative_counts = defaultdict(int)
    for interval_id, bucket, size in sorted(bucket_counts):
        interval = intervals[interval_id]
        start_rank = interval.below + cumulative_counts[interval_id]
        cumulative_counts[interval_id] += size
        ranks = [
            rank for rank in interval.ranks if start_rank <= rank < start_rank + size
        ]
        low, high = [interval.low, *cut_points[interval_id], interval.high][
            bucket // 2 : bucket // 2 + 2
        ]
        if bucket % 2:
            matches += [(interval.place, rank, high) for rank in ranks]
        elif ranks:
            subintervals.append(
                _Interval(interval.place, low, high, start_rank, size, ranks)
            )
    return matches, subintervals
