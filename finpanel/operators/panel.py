"""Build the company-by-quarter panel used as input for profiling, screening and all models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, min_by, struct, upper

from finpanel.functions.dates import quarter_of_year
from finpanel.operators.financials import (
    merge_statements,
    estimate_merged_rows_per_filing,
)
from finpanel.operators.joins import join_aggregated
from finpanel.operators.market_caps import parse_cap_columns, build_cap_series
from finpanel.operators.ordered import (
    by_group_size,
    repartition_unless_skewed,
    has_hot_group,
    number_rows,
)
from finpanel.operators.sets import stack
from finpanel.period import Period
from finpanel.scenarios import HORIZONS
from finpanel.schemas import (
    MACRO_COLUMNS,
    MEASURES,
    PANEL_KEY,
    PRICE_COLUMNS,
    SHARE_KEY,
)
from finpanel.session import run_concurrently
from finpanel.storage import materialize

QUARTERS_PER_YEAR = 4
MIN_HISTORY_ROWS = 12

_CHANGE_COLUMNS = tuple(horizon.change for horizon in HORIZONS.values())
_GROWTH_COLUMNS = tuple(
    name for horizon in HORIZONS.values() for name in (horizon.change, horizon.growth)
)
_ROW_ORDER = (
    "date",
    "market_cap",
    *MEASURES,
    "name",
    "afs",
    "sic_2d",
    *_CHANGE_COLUMNS,
)
_DIFF_COLUMNS = (
    "name",
    "assets",
    "revenues",
    "net_income",
    "operating_total",
    "market_cap",
)
PANEL_COLUMNS = (
    *PANEL_KEY,
    *("name", "date", "quarter", "year", *MEASURES, "afs", "sic_2d"),
    *MACRO_COLUMNS,
    *("market_cap", *_GROWTH_COLUMNS, "small_cap", "micro_cap"),
)


@dataclass(frozen=True)
class PanelSources:
    """Panel inputs. ``months`` holds the macroeconomic series, with at most one row per month of the period."""

    statements: Mapping[str, DataFrame]
    filings: DataFrame
    months: DataFrame
    cap_matrix: DataFrame
    quarterly_prices: DataFrame | None = None
    quarterly_cash_flows: bool = False


def filter_complete_histories(
    df: DataFrame, weight_expr: str, min_rows: int = MIN_HISTORY_ROWS
) -> DataFrame:
    """Keep company-years with exactly four rows, then companies with at least ``min_rows`` remaining rows.

    Quarters of an incomplete final year are exempt from the first filter. Rows are weighted by ``weight_expr``.
    """
    weighted_count = expr(f"sum({weight_expr})")
    is_open_quarter = col("quarter").isin(Period.of(df.sparkSession).open_quarters)
    return (
        df.repartition("cik")
        .withColumn("_rows", weighted_count.over(Window.partitionBy("cik", "year")))
        .filter((col("_rows") == QUARTERS_PER_YEAR) | is_open_quarter)
        .withColumn("_rows", weighted_count.over(Window.partitionBy("cik")))
        .filter(col("_rows") >= min_rows)
        .drop("_rows")
    )


def assemble_panel(
    sources: PanelSources, min_rows: int = MIN_HISTORY_ROWS
) -> DataFrame:
    """Join statements, macroeconomic series, market caps and optional prices, keeping only complete histories.

    ``row_no`` numbers each security's rows by date. Growth is computed before filtering, so it always reflects
    the security's full history. If prices are provided, a quarter without prices makes its year incomplete.
    """
    spark = sources.filings.sparkSession
    is_skewed = partial(_has_skewed_company, sources.statements, sources.cap_matrix)
    build_histories = partial(
        by_group_size, spark, is_skewed, partial(_build_histories, sources, min_rows)
    )
    histories_df, macro_df = run_concurrently(
        spark, [build_histories, partial(materialize, sources.months)]
    )
    price_columns = () if sources.quarterly_prices is None else PRICE_COLUMNS
    return histories_df.join(broadcast(macro_df), "date", "left").selectExpr(
        *PANEL_COLUMNS, *price_columns
    )


def _build_histories(
    sources: PanelSources, min_rows: int, *, skewed: bool
) -> DataFrame:
    """Build the numbered panel rows, without the macroeconomic series."""
    financials_df = merge_statements(
        sources.statements,
        sources.filings,
        quarterly_cash_flows=sources.quarterly_cash_flows,
        skewed=skewed,
    )
    cap_series_df = build_cap_series(sources.cap_matrix, skewed=skewed).drop("date")
    # Deduplicate market caps to avoid duplicate panel rows. Keep the count, as duplicates add to history length.
    caps_df = cap_series_df.groupBy(*cap_series_df.columns).agg(
        count("*").alias("copies")
    )
    if sources.quarterly_prices is not None:
        caps_df = repartition_unless_skewed(
            join_prices(caps_df, sources.quarterly_prices), "cik", skewed
        )
    if skewed:
        histories_df = _filter_then_join(
            materialize(financials_df), materialize(caps_df), min_rows
        )
    else:
        histories_df = filter_complete_histories(
            financials_df.join(caps_df, ["cik", "quarter"]), "copies", min_rows
        )
    numbered_df = number_rows(
        histories_df, SHARE_KEY, _ROW_ORDER, "row_no", skewed=skewed
    )
    return numbered_df.withColumn("row_no", col("row_no").cast("int"))


def _has_skewed_company(
    statements: Mapping[str, DataFrame], cap_matrix: DataFrame
) -> bool:
    """Return whether any company could exceed the group limit, before or after join fan-out."""
    combined_df = stack(
        [
            estimate_merged_rows_per_filing(statements),
            cap_matrix.select(*SHARE_KEY).dropna(),
        ]
    )
    rows_per_security = (
        f"greatest(sum(merged_rows), {len(parse_cap_columns(cap_matrix))})"
    )
    return has_hot_group(
        combined_df, ["cik"], f"{rows_per_security} * greatest(count(ticker), 1)"
    )


def _filter_then_join(
    financials_df: DataFrame, caps_df: DataFrame, min_rows: int
) -> DataFrame:
    """Filter histories on per-quarter row counts first, so the join only produces rows that are in the result."""
    join_keys = ["cik", "quarter"]
    report_counts = financials_df.groupBy(*join_keys, "year").agg(
        count("*").alias("reports")
    )
    listing_counts = caps_df.groupBy(*join_keys).agg(F.sum("copies").alias("listings"))
    valid_quarters_df = filter_complete_histories(
        report_counts.join(listing_counts, join_keys),
        "double(reports) * listings",
        min_rows,
    )
    valid_caps_df = caps_df.join(
        valid_quarters_df.hint("rebalance"), join_keys, "left_semi"
    )
    return join_aggregated(financials_df, valid_caps_df, join_keys)


def join_prices(df: DataFrame, quarterly_prices: DataFrame) -> DataFrame:
    """Inner join price statistics on upper-cased ticker and quarter."""
    prices_df = quarterly_prices.withColumnRenamed("ticker", "_symbol")
    joined_df = join_aggregated(
        df.withColumn("_symbol", upper("ticker")), prices_df, ["_symbol", "quarter"]
    )
    return joined_df.selectExpr(*df.columns, *PRICE_COLUMNS)


def diff_panels(old_panel: DataFrame, new_panel: DataFrame) -> DataFrame:
    """Classify each security and quarter in either panel as ``added``, ``removed``, ``changed`` or ``same``.

    Differences in ``row_no`` are ignored. Reported values come from the quarter's first row in ``new_panel``.
    """
    compare_columns = [name for name in new_panel.columns if name != "row_no"]
    grouped = stack([old_panel.drop("row_no"), new_panel]).groupBy(*compare_columns)
    version_counts = grouped.agg(
        expr("count_if(row_no IS NULL) AS old"),
        count("row_no").alias("new"),
        F.min("row_no").alias("row_no"),
    )
    quarters_df = version_counts.groupBy(*SHARE_KEY, "quarter").agg(
        F.sum("old").alias("rows_before"),
        F.sum("new").alias("rows_after"),
        expr("bool_and(old = new) AS same"),
        min_by(struct("row_no", *_DIFF_COLUMNS), "row_no").alias("first"),
    )
    change_expr = """CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed'
        WHEN same THEN 'same' ELSE 'changed' END AS change"""
    return quarters_df.selectExpr(
        *SHARE_KEY, "quarter", "rows_before", "rows_after", change_expr, "first.*"
    )


def build_unchanged_diff(panel: DataFrame) -> DataFrame:
    """Build the :func:`diff_panels` output for rows known to be unchanged, reading only the required columns."""
    first_row = min_by(struct("row_no", *_DIFF_COLUMNS), "row_no").alias("first")
    quarters_df = panel.groupBy(*SHARE_KEY, "quarter").agg(
        count("*").alias("size"), first_row
    )
    return quarters_df.selectExpr(
        *SHARE_KEY,
        "quarter",
        "size AS rows_before",
        "size AS rows_after",
        "'same' AS change",
        "first.*",
    )


def with_quarter_of_year(panel: DataFrame) -> DataFrame:
    """Add ``qtr``, the quarter of the year, which models use as a categorical feature."""
    return panel.withColumn("qtr", quarter_of_year("quarter"))


def get_latest_figures(panel: DataFrame) -> DataFrame:
    """Return the name, market cap and key financials from each ticker's latest row."""
    figures_expr = """struct(
        cik, date, name, market_cap, revenues, gross_profit,
        profit_loss AS net_income, operating_total AS operating_cash_flow)"""
    latest_figures = expr(
        f"max_by({figures_expr}, struct(date, cik, row_no)) AS newest"
    )
    return panel.groupBy("ticker").agg(latest_figures).select("ticker", "newest.*")
