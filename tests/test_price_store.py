"""Test that the price store reads only new or changed files and still matches a full load."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from finpanel.period import FIRST_DAY_SETTING
from finpanel.plans import market
from finpanel.session import create_small_dataframe
from finpanel.sources.keyed_table import KeyedTable
from finpanel.sources.price_store import PriceBatchFiles, PriceStore
from finpanel.storage import BUCKETS_SETTING
from tests.helpers import (
    append_table_file,
    assert_matches_sql,
    assert_rows_equal,
    read_csv_records,
    file_stamps,
    link_data_folder,
    settings,
    corrupt_file,
    stopped_at,
)


def write_price_batch(
    folder: Path, batch_id: int, bars: list[tuple], name: str = "prices"
) -> Path:
    """Append synthetic ``(ticker, day, close)`` bars for January 2020 to a batch file, creating it if needed."""
    path = folder / f"{name}_batch_{batch_id}.csv"
    lines = [
        f"2020-01-{day:02} 00:00:00-05:00,{close},1,{ticker}\n"
        for ticker, day, close in bars
    ]
    path.write_text(
        "".join(
            [
                path.read_text() if path.exists() else "Date,Close,Volume,Ticker\n",
                *lines,
            ]
        )
    )
    return path


def update(spark, folder: Path, tickers: str, **options) -> dict:
    (folder / "tickers.csv").write_text("\n".join(["TICKER", *tickers]))
    report = market.update_prices(
        spark, str(folder), folder / "out", **options
    ).collect()
    return {row.ticker: (row.bars_before, row.bars, row.avg_close) for row in report}


def refresh(spark, folder: Path, tickers: str, **options) -> int:
    tickers_df = create_small_dataframe(spark, zip(tickers), "ticker string")
    return PriceStore(spark, f"{folder}/store").refresh(
        PriceBatchFiles.of_downloader(spark, str(folder)), tickers_df, **options
    )


def read_stored_bars(spark, folder: Path):
    return (
        PriceStore(spark, f"{folder}/store")
        .bars.read()
        .selectExpr("ticker", "day(trade_date)", "close")
    )


def test_update_skips_unchanged_files_and_touches_only_affected_bucket(spark, tmp_path):
    unchanged_file = write_price_batch(
        tmp_path,
        1,
        [(ticker, 2, 10) for ticker in "ABCDEF"],
        name="odd [name] 100% {é}+",
    )
    write_price_batch(tmp_path, 2, [("A", 3, 20)])
    assert update(spark, tmp_path, "ABCDEF")["A"] == (0, 2, 15)
    corrupt_file(unchanged_file)
    file_metadata = file_stamps(tmp_path)
    assert update(spark, tmp_path, "ABCDEF")["A"] == (2, 2, 15)
    assert file_stamps(tmp_path) == file_metadata

    bucket = (
        spark.read.parquet(f"{tmp_path}/out/prices/load_0")
        .filter("ticker = 'A'")
        .first()
        .bucket
    )
    output_files = [
        *tmp_path.glob("out/prices/load_0/*/*.parquet"),
        *tmp_path.glob("out/complete_prices/*/*.csv"),
    ]
    other_bucket_files = [
        path for path in output_files if path.parent.name != f"bucket={bucket}"
    ]
    for path in other_bucket_files:
        corrupt_file(path)
    write_price_batch(tmp_path, 2, [("a", 2, 40), ("A", 6, 30)])
    assert update(spark, tmp_path, "ABCDEF") == {
        "A": (2, 3, 30),
        **dict.fromkeys("BCDEF", (1, 1, 10)),
    }
    assert {path.read_bytes()[:1] for path in other_bucket_files} == {b"?"}
    exported_records = read_csv_records(
        tmp_path / f"out/complete_prices/bucket={bucket}"
    )
    assert sorted(
        record["close"] for record in exported_records if record["ticker"] == "A"
    ) == ["20.0", "30.0", "40.0"]


def test_added_and_readded_tickers_are_backfilled_without_rereading_files(
    spark, tmp_path
):
    assert refresh(spark, tmp_path, "A") == 0
    first_file = write_price_batch(tmp_path, 1, [("A", 2, 1), ("B", 2, 2), ("C", 2, 3)])
    assert refresh(spark, tmp_path, "A") == 1
    corrupt_file(first_file)
    second_file = write_price_batch(tmp_path, 2, [("A", 2, 4), ("A", 3, 5)])
    assert refresh(spark, tmp_path, "B") == 1
    assert_rows_equal(read_stored_bars(spark, tmp_path), [("A", 2, 1.0), ("B", 2, 2.0)])
    corrupt_file(second_file)
    assert refresh(spark, tmp_path, "AB") == 0
    assert_rows_equal(
        read_stored_bars(spark, tmp_path), [("A", 2, 4.0), ("A", 3, 5.0), ("B", 2, 2.0)]
    )


def test_files_are_reread_only_when_period_starts_earlier(spark, tmp_path):
    write_price_batch(tmp_path, 1, [("A", 2, 1), ("A", 9, 2)])
    for first_day, expected_file_count in {
        "2020-01-05": 1,
        "2020-01-01": 1,
        "2020-01-03": 0,
    }.items():
        with settings(spark, {FIRST_DAY_SETTING: first_day}):
            assert refresh(spark, tmp_path, "A") == expected_file_count
    assert_rows_equal(read_stored_bars(spark, tmp_path), [("A", 2, 1.0), ("A", 9, 2.0)])


def test_backlog_is_processed_in_passes_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    rng, expected_closes = random.Random(0), {}
    for batch_id in range(16):
        bars = [
            (rng.choice("ABCD"), rng.randint(1, 9), rng.randrange(99)) for _ in range(8)
        ]
        write_price_batch(tmp_path, batch_id, bars)
        expected_closes |= {
            (ticker, day): float(close)
            for ticker, day, close in sorted(bars)
            if ticker != "D"
        }

    with settings(spark, {BUCKETS_SETTING: 2}):
        # Interrupt between the upserts to the two bar tables, then after one pass with an extended ticker list.
        with stopped_at(monkeypatch, KeyedTable, "upsert", 3):
            refresh(spark, tmp_path, "AB", files_per_pass=6)
        with stopped_at(monkeypatch, PriceStore, "_merge", 2):
            refresh(spark, tmp_path, "ABC", files_per_pass=6)
        assert 0 < refresh(spark, tmp_path, "ABC") < 16
    assert_rows_equal(
        read_stored_bars(spark, tmp_path),
        [(*key, close) for key, close in expected_closes.items()],
    )


def test_malformed_lines_are_quarantined_until_fixed(spark, tmp_path):
    def read_rejected_lines() -> list[tuple]:
        return sorted(
            (Path(row["path"]).name, row["line"])
            for row in read_csv_records(tmp_path / "out/rejected_lines")
        )

    # Simulate malformed input: an unparseable correction, a partially written line, and an error page.
    write_price_batch(tmp_path, 1, [("A", 2, 10), ("B", 2, 5)])
    unparseable_line = "2020-01-02 00:00:00-05:00,n/a,1,A"
    truncated_line = "2020-01-0"
    partial_file = write_price_batch(tmp_path, 2, [("A", 2, "n/a"), ("A", 3, 20)])
    partial_file.write_text(partial_file.read_text() + truncated_line)
    (tmp_path / "prices_batch_3.csv").write_text("Too many requests\n")
    permanent_rejects = [
        ("prices_batch_2.csv", unparseable_line),
        ("prices_batch_3.csv", "Too many requests"),
    ]

    with pytest.raises(ValueError, match="lack the columns"):
        update(spark, tmp_path, "AB")
    assert update(spark, tmp_path, "AB", skip_malformed=True) == {
        "A": (0, 2, 15),
        "B": (0, 1, 5),
    }
    assert read_rejected_lines() == [
        ("prices_batch_2.csv", truncated_line),
        *permanent_rejects,
    ]

    partial_file.write_text(partial_file.read_text() + "6 00:00:00-05:00,7,1,B\n")
    assert update(spark, tmp_path, "AB", skip_malformed=True) == {
        "A": (2, 2, 15),
        "B": (1, 2, 6),
    }
    assert read_rejected_lines() == permanent_rejects


def test_only_new_parquet_files_are_read(spark, tiny_dir, tmp_path):
    input_path = Path(
        link_data_folder(tmp_path / "data", tiny_dir, without=["price_bars"])
    )
    bars = pq.read_table(f"{tiny_dir}/price_bars.parquet")
    append_table_file(input_path, "price_bars", bars[len(bars) // 2 :])
    assert market.price_batch_ingest(
        spark, str(input_path), tmp_path
    ).first().trade_date >= date(2010, 1, 1)
    corrupt_file(input_path / "price_bars.parquet/part-0.parquet")
    append_table_file(input_path, "price_bars", bars[: len(bars) // 2])
    assert_matches_sql(
        market.price_batch_ingest(spark, str(input_path), tmp_path),
        "price_batch_ingest",
        tiny_dir,
    )


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh(spark, tmp_path / "missing", "A")
