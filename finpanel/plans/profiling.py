"""Jobs that profile the source tables and the panel."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from finpanel.operators import profiling
from finpanel.operators.correlation import pairwise_correlations
from finpanel.operators.sets import split_columns_by_type, stack
from finpanel.plans import inputs
from finpanel.plans.registry import job
from finpanel.schemas import MACRO_COLUMNS, MEASURES
from finpanel.session import run_concurrently
from finpanel.sources.delimited import write_csv
from finpanel.sources.tables import STATEMENT_TABLES, load, nan_to_null
from finpanel.storage import materialize, resolve_run_dir

LARGE_TABLES = (
    "filing_sub",
    "filing_num",
    "filing_pre",
    *STATEMENT_TABLES.values(),
    "price_bars",
)
NUMERIC_COLUMNS = (*MEASURES, *MACRO_COLUMNS, "market_cap")
TEXT_COLUMNS = ("ticker", "name", "quarter", "afs", "sic_2d")
MAIN_FEATURES = (
    "revenues",
    "assets",
    "cash",
    "liabilities",
    "interest_rate",
    "unemployment_rate",
)


def _load_panel_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return materialize(inputs.panel(spark, data_dir).selectExpr(*columns))


@job
def table_census(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = LARGE_TABLES
) -> DataFrame:
    """Count rows, duplicates, missing values and distinct companies, filings and tags in each source table."""
    identifiers = {"companies": "cik", "filings": "adsh", "tags": "tag"}

    def compute_table_counts(table: str) -> DataFrame:
        counts = profiling.census(
            load(spark, data_dir, table), identifiers, ["coreg", "footnote"]
        )
        return counts.selectExpr(f"'{table}' AS table_name", "*")

    return stack(map(compute_table_counts, tables))


@job
def approx_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the filing count and the distribution of dollar values for each tag."""
    return profiling.profile_tags(load(spark, data_dir, "filing_num"))


@job
def profile_table(
    spark: SparkSession, table_path: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the numeric and text columns of any Parquet table, such as another job's output.

    Writes the ``census``, ``nulls``, ``boxes`` and ``correlations`` reports as CSV under ``profile``.
    """
    df = nan_to_null(spark.read.parquet(table_path))
    numeric_columns, text_columns = split_columns_by_type(df)
    reports = {
        "census": profiling.census(df, identifiers={}),
        "nulls": profiling.profile_nulls(df),
        "boxes": profiling.compute_box_plot_statistics(df, numeric_columns),
    }
    if len(numeric_columns) > 1:
        reports["correlations"] = pairwise_correlations(df, numeric_columns)
    profile_dir = f"{resolve_run_dir(spark, output_dir)}/profile"
    run_concurrently(
        spark,
        [
            partial(write_csv, report, f"{profile_dir}/{name}")
            for name, report in reports.items()
        ],
    )
    return profiling.describe(df, numeric_columns, text_columns)


@job
def panel_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each panel column, highest count first."""
    return profiling.profile_nulls(inputs.panel(spark, data_dir).drop("row_no"))


@job
def panel_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the panel's numeric and text columns."""
    df = _load_panel_columns(spark, data_dir, NUMERIC_COLUMNS + TEXT_COLUMNS)
    return profiling.describe(df, NUMERIC_COLUMNS, TEXT_COLUMNS)


@job
def panel_correlations(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute pairwise correlations between numeric panel features."""
    return pairwise_correlations(inputs.panel(spark, data_dir), features)


@job
def panel_box_stats(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = MAIN_FEATURES
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of panel features."""
    return profiling.compute_box_plot_statistics(
        _load_panel_columns(spark, data_dir, features), features
    )


@job
def panel_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = MAIN_FEATURES,
    bins: int = 10,
) -> DataFrame:
    """Compute histograms of panel features with equal-width bins."""
    return profiling.compute_histograms(
        _load_panel_columns(spark, data_dir, features), features, bins
    )
