"""Tests that streaming jobs match batch results regardless of arrival order or micro-batch replay."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from finpanel.plans import streams
from finpanel.sources.fact_batches import FactBatches
from finpanel.streaming.prices import apply_deliveries, read_streamed_months
from tests.helpers import append_table_file, assert_matches_sql, link_data_folder, table


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(output_dir.glob("*/progress/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (streams.stream_fact_store, "filing_num"),
        (streams.stream_monthly_prices, "price_bars"),
        (streams.stream_info_requests, "score_requests"),
    ],
)
def test_stream_matches_batch_after_out_of_order_input_and_restart(
    spark, tiny_dir, tmp_path, job, source
):
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    link_data_folder(input_dir, tiny_dir, without=[source])
    source_table = pq.read_table(f"{tiny_dir}/{source}.parquet")
    first_chunk, second_chunk, third_chunk = map(
        source_table.take,
        np.array_split(np.random.default_rng(0).permutation(len(source_table)), 3),
    )

    append_table_file(input_dir, source, first_chunk)
    append_table_file(input_dir, source, second_chunk)
    job(spark, str(input_dir), output_dir, files_per_batch=1)
    delete_last_commit(output_dir)
    append_table_file(input_dir, source, third_chunk)
    append_table_file(input_dir, source, first_chunk)
    assert_matches_sql(job(spark, str(input_dir), output_dir), job.__name__, input_dir)


def test_fact_stream_merges_batches_incrementally(spark, tiny_dir, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    link_data_folder(input_dir, tiny_dir, without=["filing_num"])
    source_table = pq.read_table(f"{tiny_dir}/filing_num.parquet")
    for offset in range(3):
        append_table_file(
            input_dir,
            "filing_num",
            source_table.take(np.arange(offset, len(source_table), 3)),
        )
    streams.stream_fact_store(
        spark, str(input_dir), output_dir, files_per_batch=1, merge_every=2
    )
    assert FactBatches(spark, f"{output_dir}/fact_stream").unmerged() == [2]

    assert {
        row.files
        for row in streams.merge_fact_stream(
            spark, f"{output_dir}/fact_stream"
        ).collect()
    } == {1}
    delete_last_commit(output_dir)
    assert_matches_sql(
        streams.stream_fact_store(spark, str(input_dir), output_dir),
        "stream_fact_store",
        tiny_dir,
    )


def test_price_correction_rewrites_only_affected_months(spark, tmp_path):
    def process_batch(batch_id: int, closes_by_day: dict) -> None:
        bars = [
            {"bar_time": f"2020-{day} 00:00:00+00:00", "close": close}
            for day, close in closes_by_day.items()
        ]
        tickers_df = table(spark, "ticker string", [{"ticker": "A"}])
        apply_deliveries(
            table(spark, "price_bars", bars, ticker="A", batch=batch_id),
            batch_id,
            tickers=tickers_df,
            root=root,
        )

    root = str(tmp_path)
    process_batch(
        0,
        {
            "01-02": 1,
            "02-03": 2,
            "03-02": None,
            "04-01": 4,
            "04-02": 8,
            "05-04": 9,
            "05-05": 7,
        },
    )
    assert (
        read_streamed_months(spark, root).filter("month = '2020-04'").first().volatility
        == 0
    )
    process_batch(1, {"02-03": 4})
    process_batch(2, {})
    assert {
        row.month for row in spark.read.parquet(f"{root}/months/load_1").collect()
    } == {"2020-02", "2020-04"}
    assert read_streamed_months(spark, root).filter(
        "month = '2020-04'"
    ).first().volatility == pytest.approx(np.log(2))


def test_single_ticker_batch_does_not_read_or_write_other_buckets(spark, tmp_path):
    tickers_df = table(
        spark, "ticker string", [{"ticker": ticker} for ticker in "ABCDEF"]
    )

    def process_batch(batch_id: int, tickers: str) -> None:
        bars = [
            {"ticker": ticker, "bar_time": f"2020-01-0{batch_id + 2} 00:00:00+00:00"}
            for ticker in tickers
        ]
        apply_deliveries(
            table(spark, "price_bars", bars, close=1, batch=batch_id),
            batch_id,
            tickers=tickers_df,
            root=str(tmp_path),
        )

    process_batch(0, "ABCDEF")
    bucket = (
        spark.read.parquet(f"{tmp_path}/bars/load_0")
        .filter("ticker = 'A'")
        .first()
        .bucket
    )
    other_bucket_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name != f"bucket={bucket}"
    ]
    for path in other_bucket_files:
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not parquet")
    process_batch(1, "A")
    assert other_bucket_files
    assert {path.parent.name for path in tmp_path.glob("*/load_1/*/*.parquet")} == {
        f"bucket={bucket}"
    }
    assert spark.read.parquet(f"{tmp_path}/months/load_1").first().trading_days == 2
