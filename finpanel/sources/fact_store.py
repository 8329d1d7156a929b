"""A Parquet store of report facts, loaded incrementally by quarterly archive.

Layout under the root::

    joined/stmt=BS/archive=2015q2/     facts joined to their statement lines
    unjoined/facts/run=1/stmt=BS/      the same facts, with their lines and filings, as separate tables
    ledger/run=1/                      the archives loaded by a completed run

A run commits by writing its ledger entry last. Until then readers ignore its files, and the next run
overwrites them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_distinct, row_number

from finpanel.operators.facts import (
    JOINED_COLUMNS,
    JOINED_FACTS_SCHEMA,
    LINE_KEY,
    STATEMENTS,
    FilingTables,
    PeriodicReports,
    join_report_facts,
)
from finpanel.operators.joins import broadcast_if_small
from finpanel.operators.sets import stack
from finpanel.scenarios import require_one_of
from finpanel.schemas import TABLE_SCHEMAS
from finpanel.session import run_concurrently
from finpanel.storage import (
    rebalance_by,
    is_complete,
    glob_paths,
    materialize,
    read_table,
    overwrite_partitions,
    write_table,
)

_UNJOINED_TABLES = {
    "filings": "filing_sub",
    "lines": "filing_pre",
    "facts": "filing_num",
}


@dataclass(frozen=True)
class FactStore:
    """The fact store under ``root``. Supports one writer at a time."""

    spark: SparkSession
    root: str

    def finished_runs(self) -> int:
        """Return the number of committed runs."""
        return len(glob_paths(self.spark, f"{self.root}/ledger/run=*/_SUCCESS"))

    def ledger(self) -> DataFrame:
        """Return each fully loaded ``archive`` with the ``run`` that loaded it."""
        return self._of_finished_runs("ledger", "archive string")

    def refresh(self, tables: FilingTables, *, keep_unjoined: bool = True) -> int:
        """Load the archives in ``tables`` that are not in the store yet, and return their count."""
        run_id = self.finished_runs() + 1
        pending_df = materialize(
            tables.filings.select("archive")
            .distinct()
            .join(self.ledger(), "archive", "left_anti")
        )
        if not (archive_count := pending_df.count()):
            return 0

        filings_df = tables.filings.join(
            broadcast_if_small(pending_df, archive_count), "archive", "left_semi"
        )
        new_tables = replace(tables, filings=filings_df)
        joined_df, unjoined_dfs = (
            _build_joined_and_unjoined(new_tables)
            if keep_unjoined
            else (join_report_facts(new_tables), {})
        )
        write_tasks = [
            partial(
                write_table, df, f"{self.root}/unjoined/{name}/run={run_id}", ["stmt"]
            )
            for name, df in unjoined_dfs.items()
        ]
        run_concurrently(
            self.spark, [partial(self._replace_archives, joined_df), *write_tasks]
        )
        write_table(pending_df.select("archive"), f"{self.root}/ledger/run={run_id}")
        return archive_count

    def read(
        self, stmt: str | None = None, archives: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the joined facts. Passing ``stmt`` or ``archives`` prunes all other partitions."""
        df = read_table(self.spark, f"{self.root}/joined", JOINED_FACTS_SCHEMA)
        committed_df = _filter_partitions(df, stmt, archives).join(
            self.ledger(), "archive", "left_semi"
        )
        return committed_df.selectExpr(*df.columns)

    def read_unjoined(
        self, part: str, stmt: str | None = None, archives: Sequence[str] | None = None
    ) -> DataFrame:
        """Read one of the unjoined statement tables: ``filings``, ``lines`` or ``facts``."""
        require_one_of("part", part, _UNJOINED_TABLES)
        run_ids = range(1, self.finished_runs() + 1)
        if not all(
            is_complete(self.spark, f"{self.root}/unjoined/{part}/run={run_id}")
            for run_id in run_ids
        ):
            raise FileNotFoundError(
                f"Some archives under {self.root} were stored without unjoined {part}"
            )
        schema = TABLE_SCHEMAS[_UNJOINED_TABLES[part]] + (
            "" if part == "lines" else ", stmt string"
        )
        return _filter_partitions(
            self._of_finished_runs(f"unjoined/{part}", schema), stmt, archives
        ).drop("run")

    def contents(self) -> DataFrame:
        """Return fact, filing and tag counts per statement and archive, with the run that loaded the archive."""
        counts_df = (
            self.read()
            .groupBy("stmt", "archive")
            .agg(
                count("*").alias("fact_rows"),
                count_distinct("adsh").alias("filings"),
                count_distinct("tag").alias("tags"),
            )
        )
        return counts_df.join(self.ledger(), "archive").selectExpr(
            *counts_df.columns, "run AS loaded_in_run"
        )

    def _of_finished_runs(self, directory: str, schema: str) -> DataFrame:
        df = read_table(self.spark, f"{self.root}/{directory}", f"{schema}, run int")
        return df.filter(col("run") <= self.finished_runs())

    def _replace_archives(self, joined_df: DataFrame) -> None:
        partition_columns = ["stmt", "archive"]
        overwrite_partitions(
            rebalance_by(joined_df, partition_columns),
            f"{self.root}/joined",
            partition_columns,
        )


def _build_joined_and_unjoined(
    tables: FilingTables,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the joined facts, and the unjoined filings, lines and facts keyed by table name."""
    joined_df, *unjoined_dfs = map(
        stack, zip(*map(_build_route_outputs, PeriodicReports.by_route(tables)))
    )
    return joined_df, dict(zip(_UNJOINED_TABLES, unjoined_dfs))


def _build_route_outputs(reports: PeriodicReports) -> tuple[DataFrame, ...]:
    """Build the joined and unjoined outputs, normally from one join that flags the first line and fact of each key.

    The flagging window would send a hot key to a single task, so skewed filings use two joins instead.
    """
    if reports.source.skewed:
        materialized = replace(
            reports, facts=materialize(reports.facts), lines=materialize(reports.lines)
        )
        joined_df = materialized.pairs()
        lines_df = materialized.lines
        facts_df = materialized.facts.join(
            lines_df.select(*LINE_KEY, "stmt").distinct(), LINE_KEY
        )
    else:
        flagged_lines_df = _flag_first_row(
            reports.lines, [*LINE_KEY, "stmt"], "first_line"
        )
        flagged_facts_df = _flag_first_row(
            reports.facts.drop("ddate", "archive"), LINE_KEY, "first_fact"
        )
        line_facts_df = materialize(
            flagged_lines_df.join(flagged_facts_df, LINE_KEY, "left")
        )
        joined_df = line_facts_df.filter("first_fact IS NOT NULL")
        facts_df = joined_df.filter("first_line").select(*reports.facts.columns, "stmt")
        lines_df = line_facts_df.filter("first_fact IS NOT FALSE").select(
            reports.lines.columns
        )
    filings_df = reports.filings.join(
        lines_df.select("adsh", "stmt").distinct(), "adsh"
    )
    return (
        joined_df.select(JOINED_COLUMNS),
        filings_df,
        lines_df.drop("ddate"),
        facts_df,
    )


def _flag_first_row(df: DataFrame, keys: Sequence[str], flag_column: str) -> DataFrame:
    return df.withColumn(
        flag_column, row_number().over(Window.partitionBy(*keys).orderBy(keys[-1])) == 1
    )


def _filter_partitions(
    df: DataFrame, stmt: str | None, archives: Sequence[str] | None
) -> DataFrame:
    if stmt is not None:
        require_one_of("statement", stmt, STATEMENTS)
        df = df.filter(col("stmt") == stmt)
    return df if archives is None else df.filter(col("archive").isin(list(archives)))
