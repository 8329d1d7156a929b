"""Jobs on raw filings: ingesting archives, storing facts, and pivoting them as filed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from finpanel.operators import as_filed
from finpanel.operators.facts import FilingTables
from finpanel.operators.ordered import materialize_in_bounded_tasks, limited_reads
from finpanel.operators.sets import stack
from finpanel.plans.registry import job
from finpanel.sources.delimited import write_csv
from finpanel.sources.fact_store import FactStore
from finpanel.sources.filing_archives import consolidate, malformed_lines
from finpanel.sources.tables import load
from finpanel.storage import resolve_run_dir, write_table

# Columns used for each source table's control totals: (filing ID, tag, free text, amount).
_CONTROL_COLUMNS = {
    "sub": ("adsh", "NULL", "name", "NULL"),
    "num": ("adsh", "tag", "footnote", "value"),
    "pre": ("adsh", "tag", "plabel", "NULL"),
    "tag": ("NULL", "tag", "doc", "NULL"),
}


@job
def consolidate_archives(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    *,
    archives: Sequence[str] | None = None,
) -> DataFrame:
    """Merge quarterly directories of TSV files into the four filing tables.

    Appends the archives missing from each table, and writes ``companies`` and any ``malformed_lines``.
    Returns control totals per table and archive, for reconciliation with the source files. With ``archives``,
    only those directories are read, which prepares a new quarter as input for ``update_fact_store``.
    """
    run_dir = resolve_run_dir(spark, output_dir)
    tables = consolidate(spark, archive_dir, run_dir, archives)
    write_csv(tables["sub"].select("cik").distinct(), f"{run_dir}/companies")
    write_csv(malformed_lines(spark, run_dir), f"{run_dir}/malformed_lines")
    control_rows = stack(
        tables[source].selectExpr(
            f"'{source}' AS source",
            "archive",
            f"string({filing_col}) AS filing",
            f"string({tag_col}) AS tag",
            f"char_length({text_col}) AS chars",
            f"abs(double({amount_col})) AS amount",
        )
        for source, (
            filing_col,
            tag_col,
            text_col,
            amount_col,
        ) in _CONTROL_COLUMNS.items()
    )
    return control_rows.groupBy("source", "archive").agg(
        count("*").alias("row_count"),
        count_distinct("filing").alias("filings"),
        count_distinct("tag").alias("tags"),
        expr("coalesce(sum(chars), 0) AS text_chars"),
        expr("coalesce(sum(amount), 0) AS abs_value_sum"),
    )


@job
def fact_store_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the facts of annual and quarterly reports, joined to their statement lines.

    Writes ``fact_store``. If it already exists, only new archives are appended.
    """
    store = FactStore(spark, f"{resolve_run_dir(spark, output_dir)}/fact_store")
    store.refresh(FilingTables.load(spark, data_dir))
    return store.read()


@job
def update_fact_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    keep_unjoined: bool = True,
) -> DataFrame:
    """Append new archives to ``fact_store`` and summarize its contents by statement and archive."""
    store = FactStore(spark, f"{resolve_run_dir(spark, output_dir)}/fact_store")
    store.refresh(FilingTables.load(spark, data_dir), keep_unjoined=keep_unjoined)
    return store.contents()


@job
def statement_lines_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join standard tag labels and filer data to statement lines.

    Writes ``statement_lines``, partitioned by statement type.
    """
    tables = FilingTables.load(spark, data_dir)
    labelled = as_filed.join_line_labels(
        tables.lines, as_filed.standard_labels(tables.tags)
    )
    lines = as_filed.join_filer_info(labelled, tables.filings)
    return write_table(
        lines, f"{resolve_run_dir(spark, output_dir)}/statement_lines", ["stmt"]
    )


@job
def frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag occurrences per statement, and flag the tags frequent enough to become pivot columns."""
    return as_filed.compute_tag_frequencies(
        as_filed.get_presented_facts(FilingTables.load(spark, data_dir))
    )


@job
def as_filed_balance_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot balance sheets as filed, merging synonymous tags.

    Returns the main line items. Writes ``as_filed_balance_sheets``, which also includes all other frequent tags.
    """
    tables = FilingTables.load(spark, data_dir)
    pivoted = as_filed.balance_sheets(
        as_filed.get_presented_amounts(tables), tables.filings
    )
    stored = write_table(
        pivoted, f"{resolve_run_dir(spark, output_dir)}/as_filed_balance_sheets"
    )
    return stored.selectExpr(*as_filed.BALANCE_COLUMNS).distinct()


@job
def as_filed_income(
    spark: SparkSession, data_dir: str, *, max_missing: int = as_filed.MAX_MISSING_TAGS
) -> DataFrame:
    """Pivot income statements as filed, drop rows with too many missing tags, and derive overhead cost."""
    tables = FilingTables.load(spark, data_dir)
    periods = as_filed.pivot_income_periods(
        as_filed.get_presented_amounts(tables), tables.filings, max_missing
    )
    return materialize_in_bounded_tasks(
        periods.drop("adsh").distinct(), tables.facts, tables.filings
    )


@job
def income_tag_gaps(
    spark: SparkSession, data_dir: str, *, max_missing: int = as_filed.MAX_MISSING_TAGS
) -> DataFrame:
    """Count income rows by number of missing frequent tags, to help tune ``max_missing`` for ``as_filed_income``."""
    tables = FilingTables.load(spark, data_dir)
    summary = as_filed.summarize_missing_tags(
        as_filed.get_presented_amounts(tables), tables.filings, max_missing
    )
    return materialize_in_bounded_tasks(summary, tables.facts, tables.filings)


@job
def first_reported_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's income figures as first reported, before any restatement."""
    tables = FilingTables.load(spark, data_dir)
    periods = as_filed.pivot_income_periods(
        as_filed.get_presented_amounts(tables), tables.filings
    )
    return materialize_in_bounded_tasks(
        as_filed.get_first_reported_amounts(periods), tables.facts, tables.filings
    )


@job
def as_filed_equity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract equity and net income from the equity statements as filed.

    Writes ``as_filed_equity``.
    """
    tables = FilingTables.load(spark, data_dir)
    equity = as_filed.build_equity_statements(
        as_filed.get_presented_amounts(tables), tables.filings
    )
    with limited_reads(spark):
        return write_table(
            equity, f"{resolve_run_dir(spark, output_dir)}/as_filed_equity"
        )


@job
def as_filed_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenues, cost of goods and gross profit in millions where all three are reported."""
    return as_filed.compute_gross_margins(
        load(spark, data_dir, "filing_num"), load(spark, data_dir, "filing_sub")
    )
