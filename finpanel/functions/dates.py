"""Date expressions. None of them depends on the session time zone or fails on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_from_unix_date,
    floor,
    last_day,
    lit,
    regexp_replace,
    substring,
    substring_index,
    trunc,
    unix_seconds,
    when,
    year,
)

_SECONDS_PER_DAY = 86_400


def quarter_label(date: Column | str) -> Column:
    """Format the calendar quarter as ``YYYY-Qn``."""
    return concat(year(date).cast("string"), lit("-Q"), F.quarter(date).cast("string"))


def quarter_of_year(quarter: Column | str) -> Column:
    """Extract the ``Q1`` to ``Q4`` suffix from a quarter label."""
    return substring_index(quarter, "-", -1)


def quarter_end(date: Column | str) -> Column:
    """Return the last day of the calendar quarter."""
    return last_day(add_months(trunc(date, "quarter"), 2))


def month_label(date_col: str) -> Column:
    """Format the calendar month as ``YYYY-MM``."""
    return substring(col(date_col).cast("string"), 1, 7)


def month_start(month: Column | str) -> Column:
    """Return the first day of the month for a ``YYYY-MM`` label."""
    return concat(month, lit("-01")).cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null for anything else."""
    return when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_compact_date(column: str) -> Column:
    """Parse an integer or floating-point ``yyyymmdd`` value as a date, returning null if it is invalid."""
    digits = col(column).try_cast("bigint").cast("string")
    return parse_iso_date(regexp_replace(digits, r"^(\d{4})(\d\d)(\d\d)$", "$1-$2-$3"))


def parse_utc_date(text: Column) -> Column:
    """The UTC date of a time like ``2015-03-02 00:00:00-05:00``, null for any other text."""
    is_well_formed = text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d\z")
    epoch_seconds = unix_seconds(when(is_well_formed, text.try_cast("timestamp_ltz")))
    return date_from_unix_date(floor(epoch_seconds / _SECONDS_PER_DAY).cast("int"))


def fiscal_period(fy_col: str = "fy", fp_col: str = "fp") -> Column:
    """Format the fiscal period like ``2019-Q2``, returning null if either part is null."""
    return concat(col(fy_col).cast("string"), lit("-"), fp_col)
