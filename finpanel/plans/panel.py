"""Jobs that build, publish and screen the company-quarter panel."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from finpanel.operators.facts import FilingTables
from finpanel.operators.financials import merge_statements
from finpanel.operators.joins import join_aggregated
from finpanel.operators.labels import get_qualifying_rows, realized_label_sql
from finpanel.operators.market_caps import (
    build_cap_series,
    get_listed_shares,
    unpivot_caps,
)
from finpanel.operators.ordered import number_rows
from finpanel.operators.panel import (
    assemble_panel,
    get_latest_figures,
    join_prices,
    with_quarter_of_year,
)
from finpanel.operators.prices import (
    compute_monthly_statistics,
    compute_quarterly_statistics,
)
from finpanel.operators.selection import get_ordered_slices
from finpanel.period import Period
from finpanel.plans import inputs
from finpanel.plans.registry import job
from finpanel.scenarios import HORIZONS, SCENARIOS, scenario_of
from finpanel.schemas import PANEL_KEY, SERVING_SCHEMA
from finpanel.session import run_concurrently
from finpanel.sources.bundles import has_bundle, load_bundle, save_bundle
from finpanel.sources.cap_matrix import read_cap_matrix
from finpanel.sources.delimited import read_csv, write_csv
from finpanel.sources.fact_store import FactStore
from finpanel.sources.panel_files import PanelFiles, read_panel_sources
from finpanel.sources.panel_store import PanelStore
from finpanel.sources.statement_files import read_statement_file
from finpanel.sources.tables import STATEMENT_TABLES, load
from finpanel.sources.warehouse import conform_to_schema, load_table
from finpanel.standardize.preparation import prepare_facts
from finpanel.standardize.statements import KINDS, StatementKind, get_exported_rows
from finpanel.storage import (
    exists,
    is_complete,
    materialize,
    resolve_run_dir,
    write_bytes,
    write_table,
)


@job
def build_financials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    quarterly_cash_flows: bool = False,
) -> DataFrame:
    """Merge the three statements into one row per company and report, with quarterly income.

    If ``csv_dir`` is set, reads the statements from ``balance_sheets.csv``, ``income_statements.csv``
    and ``cash_flows.csv`` in that directory. Writes ``financials`` and the list of ``companies``.
    """

    def read_statement(table: str) -> DataFrame:
        if csv_dir is None:
            return load(spark, data_dir, table)
        return read_statement_file(spark, f"{csv_dir}/{table}.csv", table)

    run_dir = resolve_run_dir(spark, output_dir)
    statements = {
        code: read_statement(table) for code, table in STATEMENT_TABLES.items()
    }
    filings = load(spark, data_dir, "filing_sub")
    merged = merge_statements(
        statements, filings, quarterly_cash_flows=quarterly_cash_flows
    )
    financials = write_table(merged, f"{run_dir}/financials")
    write_csv(financials.select("cik").distinct(), f"{run_dir}/companies")
    return financials


@job
def build_market_cap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
) -> DataFrame:
    """Unpivot the market-cap matrix into a quarterly series with growth and size flags.

    If ``csv_path`` is set, reads the matrix from that spreadsheet export. Writes ``market_caps``.
    """
    matrix = (
        read_cap_matrix(spark, csv_path)
        if csv_path
        else load(spark, data_dir, "cap_matrix")
    )
    return write_table(
        build_cap_series(matrix), f"{resolve_run_dir(spark, output_dir)}/market_caps"
    )


@job
def build_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    quarterly_cash_flows: bool = False,
) -> DataFrame:
    """Build the modelling panel from pre-standardized statements, macroeconomic series and market caps.

    Cash flows stay year-to-date unless ``quarterly_cash_flows`` is set. Writes ``panel``, overwriting existing output.
    """
    sources = replace(
        inputs.load_panel_sources(spark, data_dir),
        quarterly_cash_flows=quarterly_cash_flows,
    )
    return write_table(
        assemble_panel(sources), f"{resolve_run_dir(spark, output_dir)}/panel"
    )


@job
def build_panel_with_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a panel with quarterly close, volume and volatility, limited to years with full price coverage.

    Prices are joined before the completeness checks on years and histories. Writes ``panel_with_prices``.
    """
    priced_panel = inputs.build_priced_panel(
        spark, data_dir, inputs.bars(spark, data_dir)
    )
    return write_table(
        priced_panel, f"{resolve_run_dir(spark, output_dir)}/panel_with_prices"
    )


@job
def priced_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join quarterly close, volume and volatility to the final panel, keeping only rows with prices.

    ``row_no`` is preserved, so the result can be joined to labels and predictions.
    """
    prices = compute_quarterly_statistics(
        compute_monthly_statistics(inputs.bars(spark, data_dir))
    )
    return join_prices(inputs.panel(spark, data_dir), prices)


@job
def panel_from_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    *,
    quarterly_cash_flows: bool = False,
    **paths: str,
) -> DataFrame:
    """Build the panel from CSV files, including prices if a ``monthly_prices`` path is given.

    Reads ``balance_sheets``, ``income_statements``, ``cash_flows``, ``filing_sub``, ``macro`` and ``cap_matrix``,
    each from ``<name>.csv`` unless an option with the same name overrides the path. Writes ``panel_csv``,
    overwriting existing output, and returns the data read back from it.
    """
    sources = read_panel_sources(spark, PanelFiles.in_folder(csv_dir, **paths))
    panel = assemble_panel(replace(sources, quarterly_cash_flows=quarterly_cash_flows))
    path = f"{resolve_run_dir(spark, output_dir)}/panel_csv"
    write_csv(panel, path)
    return read_csv(spark, path, panel.schema, multiline=True)


@job
def refresh_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update a stored panel from new filing archives and report the changes per share and quarter.

    Stores facts, statements, the panel and change reports in ``panel_store``. Processed archives are skipped and
    may be omitted from the input. Changes to market caps, macroeconomic series or the period propagate to the
    affected companies. If nothing has changed, writes nothing and returns the previous report.
    """
    store = PanelStore(spark, f"{resolve_run_dir(spark, output_dir)}/panel_store")
    store.refresh(
        FilingTables.load(spark, data_dir),
        inputs.months(spark, data_dir),
        load(spark, data_dir, "cap_matrix"),
    )
    return store.changes()


@job
def filings_to_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the panel from raw filing facts instead of pre-standardized statements.

    Writes ``fact_store``, one bundle per statement under ``statements``, and ``filings_panel``.
    A rerun with the same ``output_dir`` skips completed stages, unless a new archive has arrived
    since the previous run.
    """
    run_dir = resolve_run_dir(spark, output_dir)
    tables = FilingTables.load(spark, data_dir)
    store = FactStore(spark, f"{run_dir}/fact_store")
    store.refresh(tables, keep_unjoined=False)
    source_version = f"run_{store.finished_runs()}"

    def load_or_build_statement(kind: StatementKind) -> DataFrame:
        path = f"{run_dir}/statements/{kind.code}"
        if has_bundle(spark, path, source_version):
            bundle = load_bundle(spark, path)
        else:
            bundle = save_bundle(
                kind,
                [prepare_facts(store.read(kind.code))],
                tables.filings,
                path,
                source_version,
            )
        return get_exported_rows(kind, bundle.results)

    panel_path = f"{run_dir}/filings_panel"
    if is_complete(spark, panel_path) and exists(
        spark, f"{panel_path}/_from_{source_version}"
    ):
        return spark.read.parquet(panel_path)
    statements = run_concurrently(
        spark, [partial(load_or_build_statement, kind) for kind in KINDS.values()]
    )
    panel = write_table(
        assemble_panel(
            inputs.load_panel_sources(spark, data_dir, dict(zip(KINDS, statements)))
        ),
        panel_path,
    )
    write_bytes(spark, f"{panel_path}/_from_{source_version}", b"")
    return panel


@job
def publish_serving_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "serving_panel",
) -> DataFrame:
    """Load the panel's serving columns into a catalog table.

    Overwrites the table with the earlier years, then appends the period's last year in the same
    way as a later incremental load.
    """
    path = f"{resolve_run_dir(spark, output_dir)}/{table}"
    serving_df = materialize(
        conform_to_schema(
            with_quarter_of_year(inputs.panel(spark, data_dir)), SERVING_SCHEMA
        )
    )
    is_recent = year("date") >= Period.of(spark).last_day.year
    load_table(
        serving_df.filter(~is_recent), table, SERVING_SCHEMA, replace=True, path=path
    )
    load_table(
        serving_df.filter(is_recent), table, SERVING_SCHEMA, replace=False, path=path
    )
    return spark.table(table)


@job
def growth_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: str = "year-ahead",
    threshold: str = "50%",
    small_only: bool = True,
) -> DataFrame:
    """Return the quarters in which a share's realized market-cap growth exceeded the threshold."""
    label_sql = realized_label_sql(scenario_of(horizon, threshold, small_only))
    qualifying_df = inputs.panel(spark, data_dir).filter(f"{label_sql} = 1")
    return qualifying_df.select(
        *PANEL_KEY, "name", "quarter", "market_cap", HORIZONS[horizon].growth
    )


@job
def label_grid_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the growth screen for all twelve scenarios in one pass.

    Writes CSV partitioned by scenario under ``screens``, including empty partitions for scenarios with no rows.
    """
    path = f"{resolve_run_dir(spark, output_dir)}/screens"
    qualifying_df = materialize(get_qualifying_rows(inputs.panel(spark, data_dir)))
    write_csv(
        qualifying_df.select("ticker", "quarter", "scenario"),
        path,
        partition_by=["scenario"],
    )
    for partition_dir in (f"{path}/scenario={scenario.slug}" for scenario in SCENARIOS):
        if not exists(spark, partition_dir):
            write_csv(
                qualifying_df.select("ticker", "quarter").filter("false"), partition_dir
            )
    return qualifying_df.drop("scenario")


@job
def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name, market cap and key figures for each ticker."""
    return get_latest_figures(inputs.panel(spark, data_dir))


@job
def ticker_history(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Return the serving rows for ``tickers`` (default: all requested tickers) with a chronological ``position``."""
    panel = with_quarter_of_year(inputs.panel(spark, data_dir))
    if tickers is None:
        requested_tickers = (
            load(spark, data_dir, "score_requests").select("ticker").distinct()
        )
        filtered_df = join_aggregated(panel, requested_tickers, ["ticker"], "left_semi")
    else:
        filtered_df = panel.filter(col("ticker").isin(list(tickers)))
    numbered_df = number_rows(
        materialize(filtered_df), ["ticker"], ["date", "cik", "row_no"], "position"
    )
    return conform_to_schema(numbered_df, f"position bigint, {SERVING_SCHEMA}")


@job
def company_ticker_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the company and ticker pairs that have market caps, as input to price downloads.

    Writes them as CSV to ``company_tickers``.
    """
    pairs = materialize(get_listed_shares(load(spark, data_dir, "cap_matrix")))
    write_csv(pairs, f"{resolve_run_dir(spark, output_dir)}/company_tickers")
    return pairs


@job
def market_cap_slices(
    spark: SparkSession,
    data_dir: str,
    *,
    ends: int = 5,
    offset: int = 1042,
    length: int = 10,
) -> DataFrame:
    """Return the head, the tail and one offset range of the sorted market-cap series."""
    caps = unpivot_caps(load(spark, data_dir, "cap_matrix"))
    return get_ordered_slices(
        caps, caps.columns, ends=ends, offset=offset, length=length
    )
