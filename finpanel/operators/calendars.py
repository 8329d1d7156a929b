"""Operators for time series with at most one row per calendar period, which bounds window partition size."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    least,
    lit,
    row_number,
    sequence,
    transform,
    when,
)

from finpanel.scenarios import require_one_of


def month_ends(first: dt.date, last: dt.date) -> Column:
    """Return an array column of month-end dates from ``first`` to ``last``."""
    month_starts = sequence(
        lit(first.replace(day=1)), lit(last), expr("INTERVAL 1 MONTH")
    )
    return transform(month_starts, lambda start: last_day(start))


def forward_fill(
    series: DataFrame,
    date_column: str,
    columns: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Replace nulls with the last non-null value; leading nulls are not filled."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return series.withColumns(
        {name: F.last(name, True).over(window) for name in columns}
    )


def densify(
    series: DataFrame,
    keys: Sequence[str],
    date_column: str,
    value_columns: Sequence[str],
    unit: str,
    date_range: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Expand each series to one row per ``unit`` ("day" or "month"), with ``observed`` false in gaps.

    ``date_column`` holds the first day of each period. The result covers ``date_range``, which defaults
    to each series' first to last period. In gaps, ``value_columns`` are null and other columns are
    repeated. Each row is exploded into the gap that follows it, so the dense calendar is never shuffled.
    """
    require_one_of("unit", unit, ("day", "month"))
    step = expr(f"INTERVAL 1 {unit}")
    row_date = col(date_column)
    window = Window.partitionBy(*keys).orderBy(date_column)
    gap_end = (lead(row_date).over(window) - step).cast("date")
    if date_range:
        first, last = map(lit, date_range)
        start = when(row_number().over(window) == 1, first).otherwise(
            greatest(row_date, first)
        )
        stop = least(gap_end, last)
    else:
        start = row_date
        stop = coalesce(gap_end, row_date)
    is_observed = col("_period") == row_date
    return (
        series.withColumns({"_start": start, "_stop": stop})
        .filter("_start <= _stop")
        .withColumn("_period", explode(sequence("_start", "_stop", step)))
        .withColumns(
            {
                **{name: when(is_observed, col(name)) for name in value_columns},
                "observed": is_observed,
                date_column: col("_period"),
            }
        )
        .drop("_start", "_stop", "_period")
    )
