"""Descriptive statistics for arbitrary tables.

Functions that need row counts, quantiles or ranges scan their input more than once, so pass them a stored or
materialized table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    row_number,
)

from finpanel.functions.sql import explode_structs, quoted
from finpanel.operators.ordered import tasks_for
from finpanel.operators.quantiles import QUARTILES, exact_quantiles
from finpanel.operators.sets import cells, stack
from finpanel.session import create_small_dataframe

WHISKER_IQR_MULTIPLIER = 1.5

# An HLL sketch with 2^14 registers has a standard error of 0.8%. The quantile rank error is at most 1/2000.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_SKETCH_ACCURACY = 2000


def census(
    df: DataFrame, identifiers: Mapping[str, str], optional_columns: Sequence[str] = ()
) -> DataFrame:
    """Return a single row with counts of total rows, duplicate rows, incomplete rows and distinct identifiers.

    ``identifiers`` maps output names to input columns; a missing column yields a null count.
    Nulls in ``optional_columns`` do not make a row incomplete.
    """
    has_null = " OR ".join(
        f"{quoted(name)} IS NULL" for name in df.columns if name not in optional_columns
    )
    distinct_counts = [
        (
            f"count(DISTINCT {column}) AS {name}"
            if column in df.columns
            else f"bigint(NULL) AS {name}"
        )
        for name, column in identifiers.items()
    ]
    # Repartition first: nearly all rows are distinct, so map-side aggregation would hold a whole file split in memory.
    return (
        df.repartition(tasks_for(df), *df.columns)
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .selectExpr(
            "coalesce(sum(_copies), 0) AS row_count",
            "coalesce(sum(_copies - 1), 0) AS repeated_rows",
            f"coalesce(sum(IF({has_null}, _copies, 0)), 0) AS incomplete_rows",
            *distinct_counts,
        )
    )


def profile_tags(facts: DataFrame) -> DataFrame:
    """Compute exact row counts, approximate filing counts and approximate USD quartiles per tag in one aggregation."""
    usd_value = "IF(uom = 'USD', value, NULL)"
    agg_exprs = (
        "count(*) AS fact_rows",
        f"count({usd_value}) AS usd_values",
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(adsh), {_DISTINCT_SKETCH_BITS})) AS filings",
        f"percentile_approx({usd_value}, array{QUARTILES}, {_QUANTILE_SKETCH_ACCURACY}) AS q",
    )
    profile_df = (
        facts.filter("tag IS NOT NULL").groupBy("tag").agg(*map(expr, agg_exprs))
    )
    return profile_df.selectExpr(
        "* EXCEPT (q)", "q[0] AS q1", "q[1] AS median", "q[2] AS q3"
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count the nulls in each column. ``place`` is 1 for the column with the most nulls."""
    null_count_exprs = ", ".join(
        f"count(*) - count({quoted(name)})" for name in df.columns
    )
    counts_df = df.selectExpr(
        "count(*) AS total", f"array({null_count_exprs}) AS nulls"
    )
    column_names = lit(df.columns)
    # An unpartitioned window is safe here, as there is only one row per column.
    rank_window = Window.orderBy(desc("nulls"), "column_name")
    return (
        counts_df.selectExpr("total", "posexplode(nulls) AS (place, nulls)")
        .select(get(column_names, "place").alias("column_name"), "nulls", "total")
        .selectExpr("column_name", "nulls", "try_divide(nulls, total) AS null_share")
        .withColumn("place", row_number().over(rank_window))
    )


def _compute_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of quartiles per column, with nulls for columns that have no values."""
    quartiles = exact_quantiles(df, columns)
    return create_small_dataframe(
        df.sparkSession,
        [
            (column_index, name, *quartiles.get(name, [None] * 3))
            for column_index, name in enumerate(columns)
        ],
        "place int, column_name string, q1 double, median double, q3 double",
    )


def describe(
    df: DataFrame, numeric_columns: Sequence[str], text_columns: Sequence[str]
) -> DataFrame:
    """Compute exact summary statistics, with one row per column."""
    return stack(
        [_describe_numeric(df, numeric_columns), _describe_text(df, text_columns)]
    )


def _describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    agg_exprs = (
        "count(*) AS value_count",
        "avg(value) AS mean",
        "stddev_samp(value) AS stddev",
        "min(value) AS minimum",
        "max(value) AS maximum",
    )
    summary_df = (
        cells(df, columns, "double").groupBy("place").agg(*map(expr, agg_exprs))
    )
    return (
        _compute_quartiles(df, columns)
        .join(summary_df, "place", "left")
        .selectExpr(
            "column_name",
            "coalesce(value_count, 0) AS value_count",
            "mean",
            "IF(minimum = maximum AND value_count > 1, 0D, stddev) AS stddev",
            *("minimum", "q1", "median", "q3", "maximum"),
        )
    )


def _describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    frequencies_df = cells(df, columns, "string").groupBy("place", "value").count()
    summary_df = frequencies_df.groupBy("place").agg(
        F.sum("count").alias("value_count"),
        count("*").alias("distinct_values"),
        expr("min_by(value, struct(-count, value)) AS top_value"),
        F.max("count").alias("top_count"),
    )
    column_names_df = create_small_dataframe(
        df.sparkSession, enumerate(columns), "place int, column_name string"
    )
    return (
        column_names_df.join(summary_df, "place", "left")
        .drop("place")
        .fillna({"value_count": 0})
    )


def compute_box_plot_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each column that has non-null values."""
    fence_offset = f"{WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    is_low_outlier = f"value < q1 - {fence_offset}"
    is_high_outlier = f"value > q3 + {fence_offset}"
    inlier_value = f"IF({is_low_outlier} OR {is_high_outlier}, NULL, value)"
    agg_exprs = (
        f"min({inlier_value}) AS whisker_low",
        f"max({inlier_value}) AS whisker_high",
        f"count_if({is_low_outlier}) AS outliers_low",
        f"count_if({is_high_outlier}) AS outliers_high",
    )
    quartiles_df = broadcast(_compute_quartiles(df, columns))
    return (
        cells(df, columns, "double")
        .join(quartiles_df, "place")
        .groupBy(col("column_name").alias("feature"), "q1", "median", "q3")
        .agg(*map(expr, agg_exprs))
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Count each column's values in equal-width bins, including empty bins. The last bin includes the maximum."""
    values_df = cells(df, columns, "double")
    # One row per column, so this is small enough to broadcast.
    ranges_df = values_df.groupBy("place").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    bin_expr = f"IF(lo = hi, 0, least(int(floor((value - lo) * {bins} / (hi - lo))), {bins - 1}))"
    counts_df = (
        values_df.join(broadcast(ranges_df), "place")
        .groupBy("place", "lo", "hi", expr(bin_expr).alias("bin"))
        .count()
        .groupBy("place", "lo", "hi")
        .agg(expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
    )
    all_bins_expr = explode_structs(f"{bin_index} AS bin" for bin_index in range(bins))
    return (
        counts_df.withColumn("feature", get(lit(list(columns)), "place"))
        .selectExpr("*", all_bins_expr)
        .selectExpr(
            "feature",
            "bin",
            f"lo + bin * (hi - lo) / {bins} AS lower_edge",
            f"lo + (bin + 1) * (hi - lo) / {bins} AS upper_edge",
            "coalesce(counts[bin], 0) AS row_count",
        )
    )
