"""Test compaction of small fact batches, including interrupted merges and replayed batches."""

from __future__ import annotations

from pathlib import Path

from finpanel.operators.facts import JOINED_FACTS_SCHEMA
from finpanel.plans.streams import merge_fact_stream
from finpanel.sources.fact_batches import FactBatches
from tests.helpers import assert_rows_equal, read_csv_records, corrupt_file, table

SPECIAL_CHARS_ARCHIVE = "007 [a]*b/c%"
INPUT_BATCHES = [
    [("BS", "2020q1"), ("IS", "2020q1"), ("BS", SPECIAL_CHARS_ARCHIVE), ("BS", None)],
    [("BS", "2020q1"), ("BS", "2020q1")],
    [],
    [("BS", "2020q1"), ("BS", "2020q2")],
    [("BS", SPECIAL_CHARS_ARCHIVE)],
]


def add(spark, store: FactBatches, *batch_ids: int) -> None:
    for batch_id in batch_ids:
        records = [
            {"stmt": stmt, "archive": archive}
            for stmt, archive in INPUT_BATCHES[batch_id]
        ]
        store.add(table(spark, JOINED_FACTS_SCHEMA, records, line=batch_id), batch_id)


def assert_contains_batches(store: FactBatches, n_batches: int) -> None:
    expected = [
        (*fact, batch_id)
        for batch_id in range(n_batches)
        for fact in INPUT_BATCHES[batch_id]
    ]
    assert_rows_equal(store.read().select("stmt", "archive", "line"), expected)


def test_batches_merge_into_one_partition_per_statement_and_archive(spark, tmp_path):
    store = FactBatches(spark, str(tmp_path))
    store.merge()
    assert_contains_batches(store, 0)
    add(spark, store, 0, 1, 2, 3)
    store.merge(before=3)
    assert store.unmerged() == [3]
    assert_contains_batches(store, 4)

    add(spark, store, 4)
    row_counts = {
        ("BS", "2020q1"): 4,
        ("IS", "2020q1"): 1,
        ("BS", "2020q2"): 1,
        ("BS", SPECIAL_CHARS_ARCHIVE): 2,
        ("BS", None): 1,
    }
    assert_rows_equal(
        merge_fact_stream(spark, str(tmp_path)),
        [(*partition, 1, count) for partition, count in row_counts.items()],
    )
    assert not (tmp_path / "merged/batch=4/stmt=IS").exists()

    superseded = [
        record["folder"].removeprefix("file:")
        for record in read_csv_records(tmp_path / "superseded_folders")
    ]
    assert len(superseded) == 5 + 2
    for path in (
        path for folder in superseded for path in Path(folder).rglob("*.parquet")
    ):
        corrupt_file(path)
    assert_contains_batches(store, 5)
    for path in tmp_path.glob("merged/*/stmt=BS/*/*.parquet"):
        corrupt_file(path)
    assert len(store.read().filter("stmt = 'IS'").collect()) == 1


def test_interrupted_merge_and_replayed_batch_do_not_lose_or_duplicate_rows(
    spark, tmp_path
):
    store = FactBatches(spark, str(tmp_path))
    add(spark, store, 0, 1)
    store.merge()
    # Simulate an interrupted merge: no commit marker and only some of the data files.
    (tmp_path / "merged/batch=1/_SUCCESS").unlink()
    next(tmp_path.glob("merged/batch=1/stmt=IS/*/*.parquet")).unlink()
    assert_contains_batches(store, 2)

    add(spark, store, 2, 3, 4)
    (tmp_path / "joined/batch=4/_SUCCESS").unlink()
    store.merge()
    assert_contains_batches(store, 4)
    add(spark, store, 3, 4, 4)
    assert_contains_batches(store, 5)
    assert store.unmerged() == [4]
