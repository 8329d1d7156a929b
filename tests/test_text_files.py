"""Tests for reading many or large text files, using per-file headers and input splits where possible."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from finpanel.operators.prices import compute_monthly_file_statistics
from finpanel.sources import delimited, listings
from finpanel.sources.delimited import CsvFiles, read_csv
from finpanel.sources.listings import FileSet, list_file_metadata
from finpanel.sources.price_files import PriceFiles
from tests.helpers import (
    assert_rows_equal,
    write_data_folder,
    count_spark_jobs,
    settings,
    run_reference_sql,
)
from tests.test_market import make_downloads
from tests.test_plans import explain_plan

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "8k"}
SCHEMA = "id int, note string"


def make_csv_text(header: list[str], rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue()


def test_multiline_file_does_not_prevent_splitting_other_files(spark, tmp_path):
    plain_rows = [(i, f'say "{i}", twice') for i in range(3000)]
    multiline_rows = [(i, f"first\n{i},second\r\nthird") for i in range(3000)]
    unescaped_quote_rows = [(i, f'a {i}" pipe') for i in range(3000)]
    (tmp_path / "plain.csv").write_text(make_csv_text(["id", "note"], plain_rows))
    (tmp_path / "broken.csv").write_text(
        make_csv_text(["id", "note"], multiline_rows, lineterminator="\n")
    )
    (tmp_path / "stray.csv").write_text(
        "\n".join(["note,id", *(f"{note},{i}" for i, note in unescaped_quote_rows)])
    )

    with settings(spark, SMALL_SPLITS_CONF):
        df = read_csv(spark, str(tmp_path), SCHEMA, path_column="path")
        rows = df.withColumn("task", spark_partition_id()).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [*plain_rows, *multiline_rows, *unescaped_quote_rows]
    )
    for name, is_split in {"plain": True, "stray": True, "broken": False}.items():
        assert (
            len({row.task for row in rows if row.path.endswith(f"{name}.csv")}) > 3
        ) == is_split


def test_spark_job_count_is_independent_of_file_count(spark, tmp_path):
    def count_read_jobs(num_files: int) -> int:
        (tmp_path / str(num_files)).mkdir()
        for i in range(num_files):
            text = f"note,id\nn,{i}" if i % 3 else f",id,note\n0,{i},n"
            (tmp_path / f"{num_files}/{i}.csv").write_text(text)
        expected = [(i, "n") for i in range(num_files)]
        return count_spark_jobs(
            spark,
            lambda: assert_rows_equal(
                read_csv(spark, f"{tmp_path}/{num_files}", SCHEMA), expected
            ),
        )

    assert count_read_jobs(3) == count_read_jobs(200) < 10


def write_mixed_layout_files(folder, num_files: int) -> list[tuple]:
    """Write synthetic CSV files in three mutually incompatible layouts and return their rows."""
    rows = [(i, "two\nlines" if i % 3 == 2 else f"note {i}") for i in range(num_files)]
    for i, note in rows:
        layouts = [(["id", "note"], [i, note]), (["note", "id"], [note, i])]
        header, fields = [*layouts, (["", "note", "id"], ["x", note, i])][i % 3]
        (folder / f"file {i}%.csv").write_text(
            make_csv_text(header, [fields], lineterminator="\n")
        )
    return rows


@pytest.mark.parametrize("filter_bytes", [listings.MAX_FILTER_BYTES, 1])
def test_large_file_sets_avoid_path_lists_and_stay_exact_with_saturated_filter(
    spark, tmp_path, monkeypatch, filter_bytes
):
    monkeypatch.setattr(listings, "MAX_FILTER_BYTES", filter_bytes)
    monkeypatch.delattr(delimited, "in_files")
    expected = write_mixed_layout_files(tmp_path, 30)
    df = CsvFiles.inspected(spark, str(tmp_path), max_named=19).read(SCHEMA)
    assert_rows_equal(df, expected)
    assert df.count() == len(expected)

    (tmp_path / "damaged.csv").write_text("id,note\nseven,made up\n")
    with pytest.raises(
        Exception, match="Malformed line in .*damaged.csv: seven,made up"
    ):
        CsvFiles.inspected(spark, str(tmp_path), max_named=19).read(SCHEMA).collect()


def test_table_backed_file_set_prunes_scanned_files(spark, tmp_path):
    write_mixed_layout_files(tmp_path, 100)
    file_set = FileSet.of_table(
        list_file_metadata(spark, str(tmp_path)).filter(col("path").contains("7%25")),
        10,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        num_partitions = (
            spark.read.text(str(tmp_path))
            .filter(file_set.admitted)
            .rdd.getNumPartitions()
        )
    assert 10 <= num_partitions <= 13


@pytest.mark.parametrize("max_named", [0, 10])
def test_malformed_lines_are_reported_regardless_of_column_pruning(
    spark, tmp_path, max_named
):
    # Synthetic malformed input: an invalid number, a truncated line, an extra field, and an HTML error page.
    (tmp_path / "a.csv").write_text(
        "id,unused,note\n1,,fine\nten,,bad\n2,\n3,,a,b\n\n,,\n"
    )
    (tmp_path / "b.csv").write_text("<html>\nTry later\n")
    (tmp_path / "c.csv").write_text('note,id\n"two\nlines",4\n')
    df = CsvFiles.inspected(spark, str(tmp_path), max_named=max_named).read(
        SCHEMA, malformed_column="line"
    )
    assert_rows_equal(
        df.filter("line IS NULL").drop("line"),
        [(1, "fine"), (None, None), (4, "two\nlines")],
    )
    assert_rows_equal(
        df.select("line").dropna(),
        zip(["ten,,bad", "2,", "3,,a,b", "<html>", "Try later"]),
    )


def test_rejects_headerless_files_exceeding_layout_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "MAX_LAYOUTS", 4)
    for i in range(5):
        (tmp_path / f"{i}.csv").write_text(f"{i},note\n")
    with pytest.raises(ValueError, match="do they have headers"):
        read_csv(spark, str(tmp_path), SCHEMA)


def test_parses_headers_from_external_tools(spark, tmp_path):
    # Synthetic exports covering byte order marks, quoted or duplicate headers, leading blank lines, and empty files.
    file_contents = {
        "mark": "\ufeffid;note\r\n1;a\r\n",
        "mark and break": '\ufeffid;note\r\n2;"b\nb"\r\n',
        "quoted": '\n \n"note";"id";"x;y"\nc;3;\n',
        "indexes": ";;Number\n0;0;4\n",
        "header only": "id;note\n",
        "empty": "",
    }
    for name, text in file_contents.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    csv_files = CsvFiles.inspected(spark, str(tmp_path), ";")
    assert set(csv_files.headings) == {"id", "note", "x;y", "", "Number"}
    df = csv_files.read(SCHEMA, optional=["note"], synonyms={"id": "Number"})
    assert_rows_equal(df, [(1, "a"), (2, "b\nb"), (3, "c"), (4, None)])
    with pytest.raises(ValueError, match="lack the columns id, note"):
        csv_files.read(SCHEMA)
    assert read_csv(spark, f"{tmp_path}/empty.csv", SCHEMA).dtypes == [
        ("id", "int"),
        ("note", "string"),
    ]


def test_explicit_layout_skips_inspection_and_is_enforced(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,"two\nlines"\n')
    assert (
        count_spark_jobs(
            spark, lambda: read_csv(spark, str(tmp_path), SCHEMA, multiline=True)
        )
        == 1
    )
    assert_rows_equal(
        read_csv(spark, str(tmp_path), SCHEMA, multiline=True), [(1, "two\nlines")]
    )
    (tmp_path / "b.csv").write_text("note,id\n3,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEMA, multiline=True).collect()


def test_returns_are_computed_across_splits_of_large_price_file(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    days = [date(2010, 1, 1) + timedelta(rng.randrange(400)) for _ in range(6000)]
    # Synthetic closing prices, not sorted by date, with a run of missing values longer than one input split.
    closes = [
        "" if 2000 < line_no < 3500 or rng.random() < 0.2 else rng.randrange(50)
        for line_no in range(6000)
    ]
    file_contents = {
        "large.us.txt": make_csv_text(
            ["Volume", "Date", "Close"], zip(range(6000), days, closes)
        ),
        "small.us.txt": make_csv_text(
            ["Date", "Close"], zip(days[:99], closes), lineterminator="\n"
        ),
        "void.us.txt": "",
    }
    (tmp_path / "files").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "files" / name).write_bytes(text.encode())
    reference_dir = write_data_folder(
        tmp_path,
        market_downloads=make_downloads(spark, "price_file", file_contents.items()),
    )

    monkeypatch.delattr(type(spark.range(0)), "inputFiles")
    with settings(spark, SMALL_SPLITS_CONF):
        price_files = PriceFiles.in_folder(spark, f"{tmp_path}/files")
    monthly_df = compute_monthly_file_statistics(price_files.lines)
    assert (
        price_files.lines.filter("ticker = 'large'").select("block").distinct().count()
        > 10
    )
    assert_rows_equal(
        monthly_df.drop("download_id"),
        [
            row[1:]
            for row in run_reference_sql("price_file_monthly_stats", reference_dir)[1]
        ],
    )
    assert_rows_equal(
        price_files.skipped(monthly_df).drop("download_id"), [("void.us.txt", "empty")]
    )
    assert "Python" not in explain_plan(monthly_df)
