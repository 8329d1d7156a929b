"""Tests for text archives and the fact store: round trips, incremental loads and failure recovery."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from finpanel.operators import as_filed
from finpanel.operators.facts import LINE_KEY, FilingTables
from finpanel.plans.filings import (
    as_filed_balance_sheet,
    consolidate_archives,
    update_fact_store,
)
from finpanel.sources.fact_store import FactStore
from finpanel.sources.filing_archives import read_archives, write_archives
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    read_csv_records,
    file_stamps,
    write_filing_folder,
    settings,
    table,
)


def test_archive_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic names that exercise edge cases of a delimited format.
    names = [
        'say "hi", ok',
        " padded ",
        "tab\there",
        "two\nlines",
        "cr\r\nlf",
        "cr\ronly",
        "back\\slash\\",
        '\\"',
    ]
    names += ["Ünï€ode 😀", "#hash", "null", '"', " "]
    archives = ["2015q2", "007", "a b+c%20/d"]
    records = [
        {"cik": n, "name": name, "archive": archives[n % 3]}
        for n, name in enumerate(names)
    ]
    accepted = datetime(2020, 1, 2, 3, 4, 5, 678901, UTC)
    filings = table(
        spark, "filing_sub", records, adsh="#1", zipba="00501", accepted=accepted
    )
    write_archives({"sub": filings}, str(tmp_path))
    expected = filings.selectExpr("*", "NULL AS malformed_line")
    assert_rows_equal(read_archives(spark, str(tmp_path), "sub"), expected)
    assert read_archives(spark, str(tmp_path), "num").isEmpty()
    assert_rows_equal(
        read_archives(spark, str(tmp_path), "sub", archives[1:]),
        expected.filter("archive != '2015q2'"),
    )


def test_archive_consolidation_is_idempotent_and_incremental(spark, tmp_path):
    schema_columns = table(spark, "filing_sub", []).drop("archive").columns
    for quarter, cik, columns in [
        ("2020q1", 7, schema_columns),
        ("2020q2", 8, schema_columns[::-1]),
    ]:
        (tmp_path / "in" / quarter).mkdir(parents=True)
        values = {"adsh": f"a{cik}", "cik": str(cik), "name": "Acme"}
        lines = [
            "\t".join([*columns, "unused"]),
            "\t".join([*(values.get(name, "") for name in columns), "x"]),
        ]
        (tmp_path / "in" / quarter / "sub.txt").write_text("\n".join(lines))

    totals = consolidate_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows_equal(
        totals, [("sub", quarter, 1, 1, 0, 4, 0.0) for quarter in ("2020q1", "2020q2")]
    )
    assert {
        record["cik"] for record in read_csv_records(tmp_path / "out/companies")
    } == {"7", "8"}
    metadata_before = file_stamps(tmp_path / "out")
    consolidate_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert file_stamps(tmp_path / "out") == metadata_before

    latest_totals = consolidate_archives(
        spark, f"{tmp_path}/in", f"{tmp_path}/newest", archives=["2020q2"]
    )
    assert_rows_equal(latest_totals, [("sub", "2020q2", 1, 1, 0, 4, 0.0)])
    assert_rows_equal(
        consolidate_archives(spark, f"{tmp_path}/in", f"{tmp_path}/newest"), totals
    )


def test_archive_file_is_split_across_partitions_without_losing_lines(spark, tmp_path):
    header = "\t".join(table(spark, "filing_tag", []).drop("archive").columns)
    # Synthetic descriptions with an unclosed quote and with valid quoting, plus two deliberately malformed lines.
    docs = ['"never closed', '"a ""quoted""\ttab"', *(f"text {i}" for i in range(2000))]
    malformed = ["Cut\tv", "Junk\tv\tno\t0\tmonetary\tI\tlabel\tdoc"]
    lines = [f"T{i}\tv\t0\t0\tmonetary\tI\tlabel\t{doc}" for i, doc in enumerate(docs)]
    (tmp_path / "in/2020q1").mkdir(parents=True)
    (tmp_path / "in/2020q1/tag.txt").write_text("\n".join([header, *lines, *malformed]))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        rows = (
            read_archives(spark, f"{tmp_path}/in", "tag")
            .selectExpr("doc", "spark_partition_id()")
            .collect()
        )
    assert len({partition_id for _, partition_id in rows}) > 3
    assert_rows_equal(
        [row[:1] for row in rows],
        zip([docs[0], 'a "quoted"\ttab', *docs[2:], None, "doc"]),
    )
    consolidate_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert {
        record["line"] for record in read_csv_records(tmp_path / "out/malformed_lines")
    } == set(malformed)


def filter_up_to_archive(tables: FilingTables, archive: str) -> FilingTables:
    return replace(tables, filings=tables.filings.filter(f"archive <= '{archive}'"))


def test_fact_store_loads_incrementally_without_rewriting_archives(
    spark, tiny_dir, tmp_path, either_route
):
    store = FactStore(spark, f"{tmp_path}/fact_store")
    tables = FilingTables.load(spark, tiny_dir)
    assert store.read().isEmpty()
    assert store.refresh(filter_up_to_archive(tables, "2020q4")) > 0
    metadata_before = file_stamps(tmp_path)
    summary = update_fact_store(spark, tiny_dir, tmp_path).collect()
    assert {(row.archive > "2020q4", row.loaded_in_run) for row in summary} == {
        (False, 1),
        (True, 2),
    }
    assert metadata_before.items() < file_stamps(tmp_path).items()
    assert store.refresh(tables) == 0
    assert_matches_sql(store.read(), "fact_store_build", tiny_dir)

    filtered_df = store.read("BS", ["2021q2"])
    assert_rows_equal(
        filtered_df, store.read().filter("stmt = 'BS' AND archive = '2021q2'")
    )
    facts, lines = (
        store.read_unjoined(table_name, "BS", ["2021q2"])
        for table_name in ("facts", "lines")
    )
    assert_rows_equal(
        facts.join(lines, [*LINE_KEY, "stmt", "archive"]).select(filtered_df.columns),
        filtered_df,
    )
    assert (
        filtered_df.join(store.read_unjoined("filings", "BS"), "adsh").count()
        == filtered_df.count()
        > 0
    )


def test_uncommitted_run_above_broadcast_limit_is_ignored_then_overwritten(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("finpanel.operators.facts.MAX_BROADCAST_ROWS", 10)
    store = FactStore(spark, str(tmp_path))
    tables = FilingTables.load(spark, tiny_dir)
    store.refresh(filter_up_to_archive(tables, "2020q4"), keep_unjoined=False)
    committed_rows = store.read().collect()
    store.refresh(tables, keep_unjoined=False)
    (tmp_path / "ledger/run=2/_SUCCESS").unlink()
    orphan_file = next((tmp_path / "joined/stmt=BS/archive=2021q2").glob("*.parquet"))
    shutil.copy(orphan_file, orphan_file.with_name("part-doubled.parquet"))

    assert_rows_equal(store.read(), committed_rows)
    store.refresh(tables, keep_unjoined=False)
    assert_matches_sql(store.read(), "fact_store_build", tiny_dir)
    with pytest.raises(FileNotFoundError):
        store.read_unjoined("facts")


def test_each_frequent_tag_is_pivoted_to_a_unique_column(spark, tmp_path):
    values = {f"Tag{i}": i for i in range(250)} | {"Assets": -1, "NAME": -2, "tag7": -3}
    input_dir = write_filing_folder(
        spark,
        tmp_path,
        [{"adsh": "a"}],
        [("a", "BS", tag, 0, value) for tag, value in values.items()],
    )
    as_filed_balance_sheet(spark, input_dir, tmp_path / "out")
    (row,) = spark.read.parquet(f"{tmp_path}/out/as_filed_balance_sheets").collect()
    assert len(row) == len(as_filed.BALANCE_COLUMNS) + 252
    assert [row[f"Tag{i}"] for i in range(250)] == list(range(250))
    assert (row.assets, row.name, row.NAME_, row.tag7_) == (-1, "Acme", -2, -3)
