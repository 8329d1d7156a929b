"""Storage for standardized statements together with their audit logs and validation results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import partial
from json import JSONDecodeError

from pyspark.sql import DataFrame, SparkSession

from finpanel.operators.sets import stack
from finpanel.session import run_concurrently
from finpanel.sources.delimited import write_csv
from finpanel.standardize.audit import fact_log, rule_trace, rule_usage
from finpanel.standardize.rules import RULE_MASK_COLUMN
from finpanel.standardize.statements import (
    StatementKind,
    get_exported_rows,
    standardize,
)
from finpanel.standardize.validation import check_identities, summarize_checks
from finpanel.storage import (
    exists,
    materialize_together,
    read_json,
    write_json,
    write_table,
)

_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Bundle:
    """The tables in a bundle, each stored as Parquet in a directory named after its field."""

    results: DataFrame
    fact_log: DataFrame
    rule_log: DataFrame
    rule_usage: DataFrame
    validation: DataFrame


def save_bundle(
    kind: StatementKind,
    fact_dfs: Sequence[DataFrame],
    filings: DataFrame,
    path: str,
    source_version: str | None = None,
) -> Bundle:
    """Standardize prepared facts, write them as a bundle with a CSV export, and read the bundle back.

    A filing must not be split across ``fact_dfs``. ``source_version`` identifies the version of the input facts.
    """
    spark = filings.sparkSession
    statements, corrections = materialize_together(
        standardize(kind, fact_dfs, filings), fact_log(kind, stack(fact_dfs))
    )
    bundle = Bundle(
        results=statements.drop(RULE_MASK_COLUMN),
        fact_log=corrections,
        rule_log=rule_trace(kind, statements),
        rule_usage=rule_usage(kind, statements),
        validation=summarize_checks(check_identities({kind.code: statements})),
    )
    writes = [
        partial(write_table, df, f"{path}/{name}") for name, df in vars(bundle).items()
    ]
    export = partial(write_csv, get_exported_rows(kind, statements), f"{path}/export")
    write_json(spark, f"{path}/{_MANIFEST}", {"complete": False})
    *saved_tables, _ = run_concurrently(spark, [*writes, export])
    write_json(
        spark, f"{path}/{_MANIFEST}", {"complete": True, "source": source_version}
    )
    return Bundle(*saved_tables)


def has_bundle(
    spark: SparkSession, path: str, source_version: str | None = None
) -> bool:
    """Return whether a complete bundle exists at ``path`` and matches ``source_version``, if one is given."""
    try:
        manifest = (
            read_json(spark, f"{path}/{_MANIFEST}")
            if exists(spark, f"{path}/{_MANIFEST}")
            else {}
        )
    except JSONDecodeError:
        return False
    return manifest.get("complete", False) and source_version in (
        None,
        manifest["source"],
    )


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read a bundle, raising ``FileNotFoundError`` if it is missing or incomplete."""
    if not has_bundle(spark, path):
        raise FileNotFoundError(f"There is no complete bundle at {path}")
    return Bundle(
        *(spark.read.parquet(f"{path}/{field.name}") for field in fields(Bundle))
    )
