"""A panel that is updated incrementally from quarterly archives of raw filings.

Layout under the root::

    facts/                   fact store
    filings/run=2/           filings ingested by the run
    statements/BS/run=2/     standardized, graded statements of those filings
    months/run=2/            economic series used by the run
    caps/run=2/              digests of the market caps used by the run
    companies/run=2/         companies rebuilt because of new filings or revised inputs
    panel/run=2/bucket=5/    panel rows of each bucket that contains a rebuilt company
    changes/run=2/           diff of the rebuilt companies' rows against the previous run
    ledger/run=2/            archives processed by the run

A run commits by writing its ledger entry last. Readers ignore uncommitted directories, and the next run
overwrites them. Only the latest directory of each bucket is read, so older ones may be archived.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Container
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from finpanel.operators.facts import FilingTables
from finpanel.operators.joins import broadcast_if_small
from finpanel.operators.panel import (
    PanelSources,
    assemble_panel,
    diff_panels,
    build_unchanged_diff,
)
from finpanel.operators.revisions import (
    compute_cap_digests,
    symmetric_difference,
    find_outdated_companies,
)
from finpanel.period import Period
from finpanel.session import run_concurrently, create_small_dataframe
from finpanel.sources.fact_store import FactStore
from finpanel.standardize.preparation import prepare_facts
from finpanel.standardize.statements import (
    KINDS,
    StatementKind,
    get_exported_rows,
    derive_graded_items,
    join_filers,
)
from finpanel.storage import (
    get_bucket_count,
    compute_bucket,
    rebalance_by,
    glob_paths,
    materialize,
    materialize_together,
    read_json,
    write_json,
    write_table,
)


@dataclass(frozen=True)
class PanelStore:
    """Panel store at ``root``. Concurrent writers are not supported."""

    spark: SparkSession
    root: str

    def finished_runs(self) -> int:
        """Return the number of committed runs."""
        return len(glob_paths(self.spark, f"{self.root}/ledger/run=*/_SUCCESS"))

    def archives(self) -> set[str]:
        """Return the fully processed archives. There is one archive per calendar quarter."""
        last_run = self.finished_runs()
        return (
            {row.archive for row in self._up_to("ledger", last_run).collect()}
            if last_run
            else set()
        )

    def panel(self, buckets: Container[int] | None = None) -> DataFrame:
        """Read the current panel, optionally restricted to ``buckets``."""
        layouts = [
            self._layout(run) for run in range(1, max(self.finished_runs(), 1) + 1)
        ]
        latest_runs = {
            bucket: run
            for run, layout in enumerate(layouts, 1)
            for bucket in layout["rewritten"]
        }
        partitions = {
            f"{run}/bucket={bucket}"
            for bucket, run in latest_runs.items()
            if buckets is None or bucket in buckets
        }
        bucket_dirs = glob_paths(self.spark, f"{self.root}/panel/run=*/bucket=*")
        paths = [
            path for path in bucket_dirs if path.rpartition("/run=")[2] in partitions
        ]
        return self.spark.read.schema(
            StructType.fromJson(layouts[-1]["schema"])
        ).parquet(*paths)

    def changes(self) -> DataFrame:
        """Return the panel diff of the last committed run. No-op refreshes do not count as runs."""
        run = self.finished_runs()
        unchanged_df = self.panel().join(
            self._of_run("companies", run), "cik", "left_anti"
        )
        return self._of_run("changes", run).union(build_unchanged_diff(unchanged_df))

    def statements(self, kind: StatementKind) -> DataFrame:
        """Return all stored statements of one kind, with current company names."""
        last_run = self.finished_runs()
        return join_filers(
            kind,
            self._up_to(f"statements/{kind.code}", last_run),
            self._up_to("filings", last_run),
        )

    def refresh(
        self, tables: FilingTables, months: DataFrame, cap_matrix: DataFrame
    ) -> None:
        """Ingest the new archives in ``tables`` and rebuild the rows of the companies that filed in them.

        A late filing can rename a company or complete an earlier year, so the company's full history is rebuilt
        from the stored statements. Histories invalidated by revised caps, revised series or a changed period are
        rebuilt too. Panel buckets without an affected company are neither read nor written.
        """
        run = self.finished_runs() + 1
        source_archives = {
            row.archive for row in tables.filings.select("archive").distinct().collect()
        }
        pending = sorted(source_archives - self.archives())
        months, caps = materialize_together(months, compute_cap_digests(cap_matrix))
        outdated = self._outdated(months, caps, run - 1)
        if not pending and run > 1 and outdated.isEmpty():
            return
        companies = (
            self._add_statements(tables, pending, run)
            .select("cik")
            .union(outdated)
            .distinct()
        )
        companies = self._write(
            {"companies": companies, "months": months, "caps": caps}, run
        )[0]
        companies = broadcast_if_small(companies, companies.count())
        filings = self._up_to("filings", run).join(companies, "cik", "left_semi")

        def load_exported_rows(kind: StatementKind) -> DataFrame:
            items = self._up_to(f"statements/{kind.code}", run)
            return materialize(
                get_exported_rows(kind, join_filers(kind, items, filings))
            )

        statements = run_concurrently(
            self.spark, [partial(load_exported_rows, kind) for kind in KINDS.values()]
        )
        caps = cap_matrix.join(companies, "cik", "left_semi")
        rebuilt_df = assemble_panel(
            PanelSources(dict(zip(KINDS, statements)), filings, months, caps)
        )
        self._replace_companies(companies, materialize(rebuilt_df), run)
        write_table(
            create_small_dataframe(self.spark, zip(pending), "archive string"),
            self._folder("ledger", run),
        )

    def _outdated(
        self, months: DataFrame, cap_digests: DataFrame, run: int
    ) -> DataFrame:
        """Return the companies affected by changes to the series, caps or period since ``run``."""
        if not run:
            return create_small_dataframe(self.spark, [], "cik bigint")
        previous_period = Period(
            *map(dt.date.fromisoformat, self._layout(run)["period"])
        )
        first_revised_month = (
            symmetric_difference(self._of_run("months", run), months)
            .select(trunc(F.min("date"), "month"))
            .first()[0]
        )
        outdated_from = min(
            filter(
                None,
                [
                    first_revised_month,
                    previous_period.first_difference(Period.of(self.spark)),
                ],
            ),
            default=None,
        )
        revised_caps = symmetric_difference(self._of_run("caps", run), cap_digests)
        return materialize(
            find_outdated_companies(
                self._up_to("filings", run), revised_caps, outdated_from
            )
        )

    def _replace_companies(
        self, companies: DataFrame, rebuilt_df: DataFrame, run: int
    ) -> None:
        """Rewrite the buckets that contain ``companies``, and diff only those companies' rows."""
        num_buckets = (
            self._layout(1)["buckets"] if run > 1 else get_bucket_count(self.spark)
        )
        affected_buckets = sorted(
            row.bucket
            for row in companies.select(compute_bucket("cik", num_buckets))
            .distinct()
            .collect()
        )
        previous_df = self.panel(affected_buckets) if run > 1 else rebuilt_df.limit(0)
        merged_df = rebuilt_df.unionByName(
            previous_df.join(companies, "cik", "left_anti")
        ).select("*", compute_bucket("cik", num_buckets))
        write_table(
            rebalance_by(merged_df, ["bucket"]), self._folder("panel", run), ["bucket"]
        )
        write_table(
            diff_panels(previous_df.join(companies, "cik", "left_semi"), rebuilt_df),
            self._folder("changes", run),
        )
        # A bucket that is now empty gets no partition directory, so record the rewritten buckets explicitly.
        layout = {
            "buckets": num_buckets,
            "rewritten": affected_buckets,
            "schema": rebuilt_df.schema.jsonValue(),
        }
        layout["period"] = list(map(str, Period.of(self.spark).days))
        write_json(self.spark, f"{self._folder('panel', run)}/_layout.json", layout)

    def _layout(self, run: int) -> dict:
        return read_json(self.spark, f"{self._folder('panel', run)}/_layout.json")

    def _add_statements(
        self, tables: FilingTables, archives: list[str], run: int
    ) -> DataFrame:
        """Write the facts, statements and filings of ``archives``, and return the filings."""
        fact_store = FactStore(self.spark, f"{self.root}/facts")
        fact_store.refresh(tables, keep_unjoined=False)
        outputs = {"filings": tables.filings.filter(col("archive").isin(archives))}
        for code, kind in KINDS.items():
            outputs[f"statements/{code}"] = derive_graded_items(
                kind, prepare_facts(fact_store.read(code, archives))
            )
        return self._write(outputs, run)[0]

    def _write(self, outputs: dict[str, DataFrame], run: int) -> list[DataFrame]:
        write_tasks = [
            partial(write_table, df, self._folder(name, run))
            for name, df in outputs.items()
        ]
        return run_concurrently(self.spark, write_tasks)

    def _of_run(self, name: str, run: int) -> DataFrame:
        return self.spark.read.parquet(self._folder(name, run))

    def _folder(self, name: str, run: int) -> str:
        return f"{self.root}/{name}/run={run}"

    def _up_to(self, name: str, last_run: int) -> DataFrame:
        return self.spark.read.parquet(
            *(self._folder(name, run) for run in range(1, last_run + 1))
        )
