"""Deterministic train/test splits and cross-validation folds."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    md5,
    row_number,
    substring,
    when,
)

from finpanel.operators.ordered import number_rows
from finpanel.schemas import PANEL_KEY

SEED = 42
TABULAR_TEST_FRACTION = 0.2
SEQUENCE_TEST_FRACTION = 0.3
EXPANDING_FOLDS = 5

# Hashes are uniformly distributed, so a three-digit hex prefix spreads tickers evenly over 4,096 buckets.
_BUCKET_DIGITS = 3


def ticker_side(rows: DataFrame, test_share: float, seed: int = SEED) -> Column:
    """Return an expression that assigns each row to the ``train`` or ``test`` split by ticker.

    Tickers are ordered by a seeded hash, and the first ``test_share`` of them, rounded up, form the
    test set. Only the cutoff ticker is collected; comparing against it avoids a join.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    if test_share == 0:
        return lit("train")
    digest = md5(concat(lit(f"{seed}:"), "ticker"))
    tickers_df = rows.select("ticker").distinct().withColumn("digest", digest)
    tickers_df = tickers_df.withColumn("bucket", substring("digest", 1, _BUCKET_DIGITS))
    bucket_counts = sorted(tickers_df.groupBy("bucket").count().collect())

    cutoff_rank = math.ceil(
        Fraction(str(test_share)) * sum(size for _, size in bucket_counts)
    )
    if not cutoff_rank:
        return lit("train")
    for bucket, size in bucket_counts:
        if cutoff_rank <= size:
            break
        cutoff_rank -= size
    rank_in_bucket = row_number().over(
        Window.partitionBy("bucket").orderBy("digest", "ticker")
    )
    ranked_df = tickers_df.filter(col("bucket") == bucket).withColumn(
        "place", rank_in_bucket
    )
    (cutoff,) = ranked_df.filter(col("place") == cutoff_rank).collect()
    is_test = (digest < cutoff.digest) | (
        (digest == cutoff.digest) & (col("ticker") <= cutoff.ticker)
    )
    return when(is_test, "test").otherwise("train")


def with_stratified_folds(
    samples: DataFrame,
    fold_counts: Sequence[int] = (5, 3),
    order: Sequence[str] = PANEL_KEY,
) -> DataFrame:
    """Add ``fold_of_<k>`` columns that split each label's ordered samples into k contiguous, near-equal folds."""
    numbered_df = number_rows(samples, ["label"], order, "_position", size="_samples")
    fold_exprs = [
        f"int({k} * (_position - 1) DIV _samples) AS fold_of_{k}" for k in fold_counts
    ]
    return numbered_df.selectExpr(*samples.columns, *fold_exprs)


def with_ticker_folds(
    samples: DataFrame, fold_counts: Sequence[int] = (5, 3)
) -> DataFrame:
    """Add ``fold_of_<k>`` columns by hashing the ticker, so all of a ticker's samples are in the same fold."""
    fold_exprs = [
        f"int(pmod(xxhash64(ticker), {k})) AS fold_of_{k}" for k in fold_counts
    ]
    return samples.selectExpr("*", *fold_exprs)


def with_expanding_folds(
    series_df: DataFrame, num_folds: int = EXPANDING_FOLDS
) -> DataFrame:
    """Explode each time series row into one row per expanding-window ``fold`` that trains or tests on it.

    ``series_df`` must have a 1-based ``position`` and ``series_rows``. Fold 0 holds out the last 20%. Each
    other fold tests on one of the last ``num_folds`` equal-sized blocks and trains on all earlier rows.
    Adds ``train_rows``, ``test_rows`` and ``is_test``. Series that are too short for the folds are dropped.
    """
    block_size_expr = f"series_rows DIV {num_folds + 1}"
    train_rows_expr = f"IF(fold = 0, 4 * series_rows DIV 5, series_rows - ({num_folds + 1} - fold) * ({block_size_expr}))"
    return (
        series_df.filter(col("series_rows") > num_folds)
        .selectExpr("*", f"explode(sequence(0, {num_folds})) AS fold")
        .selectExpr("*", f"{train_rows_expr} AS train_rows")
        .selectExpr(
            "*",
            f"IF(fold = 0, series_rows - train_rows, {block_size_expr}) AS test_rows",
        )
        .filter("position <= train_rows + test_rows")
        .selectExpr("*", "position > train_rows AS is_test")
    )


def summarize_fold_boundaries(folds_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the train and test sizes, training end date and test date range for each series and fold."""
    return folds_df.groupBy(*keys, "fold", "train_rows", "test_rows").agg(
        expr("max(IF(is_test, NULL, date)) AS train_end"),
        expr("min(IF(is_test, date, NULL)) AS test_start"),
        F.max("date").alias("test_end"),
    )
