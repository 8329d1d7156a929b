"""Jobs that ingest and resample macroeconomic series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finpanel.operators import macro
from finpanel.plans.market import price_batch_ingest
from finpanel.plans.registry import job
from finpanel.scenarios import require_one_of
from finpanel.sources.delimited import write_csv
from finpanel.sources.payloads import (
    explode_records,
    parse_macro_responses,
    get_unusable_responses,
)
from finpanel.sources.tables import load
from finpanel.storage import materialize, resolve_run_dir, write_table


@job
def macro_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw macroeconomic API responses into dated observations.

    Writes responses with no observations, along with their series and status, to ``unusable_macro_responses``.
    """
    parsed = materialize(
        parse_macro_responses(load(spark, data_dir, "macro_responses"))
    )
    write_csv(
        get_unusable_responses(parsed),
        f"{resolve_run_dir(spark, output_dir)}/unusable_macro_responses",
    )
    return explode_records(parsed, "response_id", "series_id")


@job
def build_macro(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align growth, interest, unemployment and inflation by month, forward-filling gaps.

    Writes ``macro``.
    """
    monthly_macro = macro.build_monthly_macro(load(spark, data_dir, "macro_responses"))
    return write_table(monthly_macro, f"{resolve_run_dir(spark, output_dir)}/macro")


@job
def macro_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reindex the series to a complete month-end calendar, leaving gaps unfilled so that they are visible.

    Writes the result as CSV to ``macro_calendar``.
    """
    calendar = materialize(
        macro.reindex_to_month_ends(load(spark, data_dir, "macro_responses"))
    )
    write_csv(calendar, f"{resolve_run_dir(spark, output_dir)}/macro_calendar")
    return calendar


@job
def macro_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the forward-filled monthly series by calendar quarter."""
    return macro.compute_quarterly_means(
        macro.forward_fill_months(load(spark, data_dir, "macro_responses"))
    )


@job
def ingest_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    task: str = "macro",
) -> DataFrame:
    """Ingest one type of raw download, selected by ``task``: ``macro`` or ``prices``."""
    tasks = {"macro": macro_calendar, "prices": price_batch_ingest}
    require_one_of("task", task, tasks)
    return tasks[task](spark, data_dir, output_dir)
