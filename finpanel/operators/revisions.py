"""Detect companies whose panel rows are stale after revisions to market caps or macroeconomic series.

Panel rows never depend on future data: each uses the series values for its date and growth from earlier market
caps. A revision therefore only affects companies with a report on or after its date, and appending a new quarter
affects very few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, least, lit, trunc, xxhash64

from finpanel.operators.market_caps import unpivot_caps
from finpanel.operators.sets import stack


def compute_cap_digests(cap_matrix: DataFrame) -> DataFrame:
    """Compute an order-independent ``digest`` of the market caps per ``cik`` and ``date``, including duplicates."""
    row_hash = xxhash64("ticker", "market_cap").cast("decimal(28, 0)")
    return (
        unpivot_caps(cap_matrix)
        .groupBy("cik", "date")
        .agg(F.sum(row_hash).alias("digest"))
    )


def symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows present in exactly one of two deduplicated DataFrames, treating nulls as equal."""
    return (
        stack([old_df, new_df])
        .groupBy(*new_df.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )


def find_outdated_companies(
    filings: DataFrame, revised_caps: DataFrame, global_revision_date: dt.date | None
) -> DataFrame:
    """Return each ``cik`` that has a report affected by a revision.

    A report is affected if it falls in or after the quarter of the company's earliest row in ``revised_caps``,
    or on or after ``global_revision_date``.
    """
    company_revisions_df = revised_caps.groupBy("cik").agg(
        trunc(F.min("date"), "quarter").alias("own_from")
    )
    revised_from = date_format(
        least("own_from", lit(global_revision_date).cast("date")), "yyyyMMdd"
    ).cast("int")
    latest_periods_df = filings.groupBy("cik").agg(F.max("period").alias("period"))
    return (
        latest_periods_df.join(company_revisions_df, "cik", "left")
        .filter(col("period") >= revised_from)
        .select("cik")
    )
