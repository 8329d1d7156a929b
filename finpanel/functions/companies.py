"""Column expressions that classify companies by size and industry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring

# Market cap thresholds, in USD millions.
SMALL_CAP_THRESHOLD = 2000
MICRO_CAP_THRESHOLD = 300


def size_flags(market_cap_col: str = "market_cap") -> dict[str, Column]:
    """Return the 0/1 indicator columns ``small_cap`` and ``micro_cap``."""
    return {
        "small_cap": (col(market_cap_col) <= SMALL_CAP_THRESHOLD).cast("int"),
        "micro_cap": (col(market_cap_col) < MICRO_CAP_THRESHOLD).cast("int"),
    }


def industry_group(sic_col: str = "sic") -> Column:
    """Return the first two digits of the SIC code, without zero-padding it, or ``na`` if it is null."""
    return coalesce(substring(col(sic_col).cast("string"), 1, 2), lit("na"))
