"""Align monthly macroeconomic series into one wide table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    explode,
    expr,
    max_by,
    struct,
    when,
)

from finpanel.functions.dates import quarter_end
from finpanel.operators.calendars import forward_fill, month_ends
from finpanel.period import Period
from finpanel.schemas import MACRO_COLUMNS
from finpanel.sources.payloads import explode_records, parse_macro_responses

# Map each output column to the publisher's series ID.
SERIES_IDS = {
    "gdp": "BBKMGDP",
    "interest_rate": "FEDFUNDS",
    "unemployment_rate": "UNRATE",
    "median_cpi": "MEDCPIM158SFRBCLE",
}
LOOKBACK_YEARS = 10


def align_series(
    responses: DataFrame, date_range: tuple[dt.date, dt.date]
) -> DataFrame:
    """Pivot responses to one row per observed month in ``date_range`` and one column per series.

    Each series comes from its latest non-empty response. Revisions appear as duplicate months later
    in the response; the first published value is kept.
    """
    series_responses = responses.filter(col("series_id").isin(*SERIES_IDS.values()))
    recency = when(array_size("records") > 0, struct("fetched_at", "response_id"))
    latest_responses = (
        parse_macro_responses(series_responses)
        .groupBy("series_id")
        .agg(max_by("records", recency).alias("records"))
    )
    first_published = [
        expr(
            f"min_by(value, IF(series_id = '{series_id}', position, NULL)) AS {column}"
        )
        for column, series_id in SERIES_IDS.items()
    ]
    return (
        explode_records(latest_responses, "series_id")
        .filter(col("obs_date").between(*date_range))
        .groupBy(F.last_day("obs_date").alias("date"))
        .agg(*first_published)
    )


def forward_fill_months(responses: DataFrame) -> DataFrame:
    """Align and forward-fill the series, from ``LOOKBACK_YEARS`` before the period to the day after it ends."""
    first_day, last_day = Period.of(responses.sparkSession).days
    date_range = dt.date(
        first_day.year - LOOKBACK_YEARS, 1, 1
    ), last_day + dt.timedelta(days=1)
    return forward_fill(align_series(responses, date_range), "date", MACRO_COLUMNS)


def build_monthly_macro(responses: DataFrame) -> DataFrame:
    """Return the forward-filled months from the start of the period. Earlier months only seed the fill."""
    return forward_fill_months(responses).filter(
        col("date") >= Period.of(responses.sparkSession).first_day
    )


def compute_quarterly_means(monthly_df: DataFrame) -> DataFrame:
    """Average each series per calendar quarter."""
    means = [avg(column).alias(column) for column in MACRO_COLUMNS]
    return monthly_df.groupBy(quarter_end("date").alias("quarter_end")).agg(*means)


def reindex_to_month_ends(responses: DataFrame) -> DataFrame:
    """Reindex the series to every month end in the period's years, leaving gaps null."""
    date_range = Period.of(responses.sparkSession).whole_years
    calendar = responses.sparkSession.range(1).select(
        explode(month_ends(*date_range)).alias("date")
    )
    return calendar.join(align_series(responses, date_range), "date", "left")
