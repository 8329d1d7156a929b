"""Tests for prices, price files and vendor responses, including malformed input."""

from __future__ import annotations

import json
import math
from datetime import UTC, date, datetime

import pytest

from finpanel.plans import inputs, macro, market
from finpanel.session import create_small_dataframe
from finpanel.sources.delimited import write_csv
from finpanel.sources.keyed_table import KeyedTable
from finpanel.sources.price_store import merge_batches, get_price_table
from finpanel.sources.tables import load
from finpanel.storage import BUCKETS_SETTING
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    read_csv_records,
    write_data_folder,
    settings,
    table,
)

FETCHED_AT = datetime(2024, 7, 1, tzinfo=UTC)


def make_downloads(spark, kind, bodies):
    records = [
        {"download_id": n, "name": name, "body": body}
        for n, (name, body) in enumerate(bodies)
    ]
    return table(
        spark, "market_downloads", records, kind=kind, status=200, fetched_at=FETCHED_AT
    )


@pytest.fixture
def one_ticker(spark, tmp_path):
    closes = {
        "2024-01-02": 100,
        "2024-01-03": 110,
        "2024-01-04": 99,
        "2024-03-28": 50,
        "2023-06-30": None,
    }
    bars = [
        {"bar_time": f"{day} 00:00:00-05:00", "close": close}
        for day, close in closes.items()
    ]
    bars += [
        {**bars[0], "close": 1, "batch": 0},
        {"bar_time": "n/a"},
        {**bars[0], "ticker": "unlisted"},
    ]
    return write_data_folder(
        tmp_path,
        price_bars=table(spark, "price_bars", bars, ticker="abc", batch=1, volume=10),
        cap_matrix=table(
            spark, "ticker string", [{"ticker": "Abc"}, {"ticker": "ABC"}, {}]
        ),
        market_downloads=make_downloads(
            spark, "share_info", [("abc", '{"sharesOutstanding": 2}')]
        ),
    )


def test_volatility_requires_two_returns(spark, one_ticker):
    monthly_stats = market.monthly_price_stats(spark, one_ticker).select(
        "month", "avg_close", "volatility"
    )
    january_vol = math.log(1.1) - math.log(0.9)
    assert_rows_equal(
        monthly_stats,
        [
            ("2023-06", None, 0.0),
            ("2024-01", 103.0, january_vol),
            ("2024-03", 50.0, 0.0),
        ],
    )


def test_quarter_end_snapshot_requires_exact_date_match(spark, one_ticker, tmp_path):
    snapshot = market.quarter_end_snapshot(
        spark, one_ticker, tmp_path / "out", per_ticker=True
    )
    quarter_ends = (date(2023, 6, 30), date(2023, 12, 31), date(2024, 3, 31))
    assert_rows_equal(
        snapshot.filter("status != 'no_prices'"),
        [("ABC", end, "no_close_or_shares", 2.0, None) for end in quarter_ends],
    )
    assert (
        len(read_csv_records(tmp_path / "out/quarter_end_caps_by_ticker/ticker=ABC"))
        == 58
    )


def test_merge_batches_is_order_independent_and_idempotent(spark, tiny_dir, tmp_path):
    prices = get_price_table(spark, str(tmp_path))
    tickers = inputs.tickers(spark, tiny_dir)
    bars = load(spark, tiny_dir, "price_bars")
    merge_batches(prices, bars.filter("batch >= 9"), tickers)
    merge_batches(prices, bars.filter("batch <= 4"), tickers)
    (tmp_path / "load_1/_SUCCESS").unlink()
    assert prices.read().filter("batch <= 4").isEmpty()

    assert_matches_sql(
        merge_batches(prices, bars, tickers), "price_batch_ingest", tiny_dir
    )
    assert prices.versions().filter("load = 1 AND batch >= 9").isEmpty()
    assert_matches_sql(
        merge_batches(prices, bars, tickers), "price_batch_ingest", tiny_dir
    )
    assert prices.last_load() == 1


def test_update_prices_ingests_appended_rows_and_backfills_new_tickers(spark, tmp_path):
    def run_update(tickers: str, **files: str):
        for name, text in {**files, "tickers": f"TICKER\n{tickers}"}.items():
            (tmp_path / f"{name}.csv").write_text(text.replace("@", " 00:00:00-05:00"))
        return market.update_prices(spark, str(tmp_path), tmp_path / "out").drop(
            "first_date", "last_date"
        )

    initial_csv = (
        "Date,Open,Close,Volume,Ticker\n2020-01-02@,,1,10.0,A\n2020-01-02@,,7,,b\n"
    )
    assert_rows_equal(
        run_update("A", prices_batch_9=initial_csv), [("A", 0, 1, 9, 1.0, 10.0)]
    )
    updated_files = {
        "prices_batch_9": f"{initial_csv}2020-01-03@,,5,30,A\n",
        "prices_batch_10": "Ticker,Volume,Close,Date\nA,20,0,2020-01-02@",
    }
    assert_rows_equal(
        run_update("A\nB\nC", **updated_files),
        [
            ("A", 1, 2, 10, 2.5, 25.0),
            ("B", 0, 1, 9, 7.0, None),
            ("C", 0, 0, *[None] * 3),
        ],
    )
    assert (
        sum(
            len(read_csv_records(bucket_dir))
            for bucket_dir in tmp_path.glob("out/complete_prices/bucket=*")
        )
        == 3
    )


def test_market_cap_is_close_times_shares_on_continuous_calendar(spark, one_ticker):
    monthly_caps = market.monthly_market_cap(spark, one_ticker)
    assert monthly_caps.count() == 10
    expected = [
        ("ABC", date(2024, 1, 31), 206.0, 198.0, 2.0),
        ("ABC", date(2024, 3, 31), 100.0, 100.0, 2.0),
    ]
    assert_rows_equal(monthly_caps.dropna(), expected)
    assert_rows_equal(
        market.quarterly_cap_rollup(spark, one_ticker).dropna(),
        [("ABC", "2024-Q1", 153.0, date(2024, 3, 31))],
    )
    quarterly_prices = market.quarterly_price_rollup(spark, one_ticker).drop(
        "ticker", "avg_volatility"
    )
    assert_rows_equal(
        quarterly_prices, [("2023-Q2", None, 10.0), ("2024-Q1", 76.5, 20.0)]
    )


def test_share_count_drift_requires_two_observations(spark, tmp_path):
    share_counts = [("a", 1), ("A", 3), ("A", 5), ("B", 0.1), ("B", 0.1), ("C", 9)]
    bodies = [
        (name, json.dumps({"sharesOutstanding": shares}))
        for name, shares in share_counts
    ]
    input_dir = write_data_folder(
        tmp_path, market_downloads=make_downloads(spark, "share_info", bodies)
    )
    assert_rows_equal(
        market.share_count_drift(spark, input_dir),
        [("A", 3, 2.0, 2.0), ("B", 2, 0.0, 2.0)],
    )


def test_monthly_cap_average_deduplicates_dates_and_rounds_half_to_even(
    spark, tmp_path
):
    pages = [{"01": 1, "02": 1.25}, {"02": 1.25}]
    bodies = [
        json.dumps(
            [{"date": f"2020-01-{day}", "marketCap": cap} for day, cap in page.items()]
        )
        for page in pages
    ]
    input_dir = write_data_folder(
        tmp_path,
        market_downloads=make_downloads(spark, "cap_history", zip("AA", bodies)),
    )
    monthly_caps = market.monthly_cap_average(spark, input_dir)
    assert monthly_caps.count() == 174
    assert_rows_equal(monthly_caps.dropna(), [("A", date(2020, 1, 31), 1.12)])


def test_snapshot_compacts_old_loads_and_survives_replay(spark, tmp_path):
    schema = "key int, value int"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_loads=2)
    for load_id, changes in [
        (0, {1: 0, 2: 0}),
        (1, {2: 1}),
        (2, {3: 2}),
        (3, {1: 99, 4: 99}),
        (3, {3: 3}),
    ]:
        with settings(spark, {BUCKETS_SETTING: 1}):
            keyed_table.upsert(
                create_small_dataframe(spark, changes.items(), schema), load_id
            )
    assert_rows_equal(keyed_table.read(), [(1, 0), (2, 1), (3, 3)])
    assert_rows_equal(
        keyed_table.resolve(keyed_table.versions(before=2)), [(1, 0), (2, 1)]
    )
    assert {path.split("/")[-3] for path in keyed_table.versions().inputFiles()} == {
        "snapshot_2",
        "load_3",
    }


def test_ingests_price_batches_from_csv(spark, tiny_dir, tmp_path):
    write_csv(
        load(spark, tiny_dir, "price_bars").repartition(3, "batch"),
        f"{tmp_path}/batches",
    )
    ingested_df = market.price_batch_ingest(
        spark, tiny_dir, csv_dir=f"{tmp_path}/batches"
    )
    assert_matches_sql(ingested_df, "price_batch_ingest", tiny_dir)


def test_each_price_file_is_parsed_with_its_own_header(spark, tiny_dir, tmp_path):
    # Synthetic files, most of them deliberately malformed.
    files = {
        "a.us.txt": "Date,Close,Volume\n2020-01-02,2,10\n\n2020-01-03,n/a,1.5\n2020-01-06\n2009-12-31,9,9\n",
        "b é+.us.txt": "Volume,Date,Close\r\n7,2020-01-02,4\r\n",
        "c.us.txt": "Date,Open\n2020-01-02,1\n",
        "d.us.txt": "Date,Close\n",
        "e +.us.txt": "",
    }
    for name, body in files.items():
        (tmp_path / name).write_bytes(body.encode())
    monthly_stats = market.price_file_monthly_stats(
        spark, tiny_dir, tmp_path / "_out", file_dir=str(tmp_path)
    )
    expected = [
        ("a", "2020-01", 2.0, 10, 10.0, 0.0),
        ("b é+", "2020-01", 4.0, 7, 7.0, None),
    ]
    assert_rows_equal(monthly_stats.drop("download_id"), expected)
    skipped = {
        record["name"]: record["reason"]
        for record in read_csv_records(tmp_path / "_out/skipped_files")
    }
    assert skipped == {
        "c.us.txt": "missing_columns",
        "d.us.txt": "no_dated_lines",
        "e +.us.txt": "empty",
    }
    assert {
        record["ticker"] for record in read_csv_records(tmp_path / "_out/file_tickers")
    } == {"a", "b é+"}


def test_cap_history_keeps_latest_value_even_if_null(spark, tmp_path):
    first = [
        {"date": "2020-01-01", "marketCap": 1},
        {"date": "2020-01-02", "marketCap": 2},
        5,
        None,
    ]
    second = [
        {"date": "2020-01-02", "marketCap": 3},
        {"date": "2020-01-02", "marketCap": "4"},
    ]
    # The last two responses are synthetic failures: one is truncated, the other is an error object.
    bodies = [
        json.dumps(first),
        json.dumps({"historical": second}),
        json.dumps(first)[:-1],
        '{"error": 1}',
    ]
    input_dir = write_data_folder(
        tmp_path,
        market_downloads=make_downloads(spark, "cap_history", zip("aAbc", bodies)),
    )
    daily_caps = market.cap_history_daily(spark, input_dir, tmp_path / "out")
    assert_rows_equal(
        daily_caps.filter("observed"),
        [("A", date(2020, 1, 1), 1.0, True), ("A", date(2020, 1, 2), None, True)],
    )
    assert daily_caps.count() == (date(2024, 7, 1) - date(2010, 1, 1)).days
    assert {
        record["ticker"]
        for record in read_csv_records(tmp_path / "out/unusable_cap_responses")
    } == {"B", "C"}


def test_macro_series_keep_first_published_value(spark, tmp_path):
    def make_body(*observations):
        return json.dumps(
            {
                "observations": [
                    {"date": day, "value": value} for day, value in observations
                ]
            }
        )

    latest = make_body(
        ("2009-12-01", "1"),
        ("2010-01-01", "."),
        ("2010-01-01", "2"),
        ("2010-03-01", "3"),
        ("x", "4"),
    )
    bodies = [make_body(("2010-02-01", "9")), latest, make_body(), latest[:-2]]
    records = [{"response_id": n, "body": text} for n, text in enumerate(bodies)]
    records.append({"response_id": 9, "body": bodies[0], "status": 500})
    responses = table(
        spark,
        "macro_responses",
        records,
        series_id="UNRATE",
        status=200,
        fetched_at=FETCHED_AT,
    )
    input_dir = write_data_folder(tmp_path, macro_responses=responses)

    monthly_macro = macro.build_macro(spark, input_dir).select(
        "date", "unemployment_rate", "gdp"
    )
    assert_rows_equal(
        monthly_macro, [(date(2010, 1, 31), 1.0, None), (date(2010, 3, 31), 3.0, None)]
    )
    assert_matches_sql(
        macro.macro_observations(spark, input_dir, tmp_path / "out"),
        "macro_observations",
        input_dir,
    )
    rejected = read_csv_records(tmp_path / "out/unusable_macro_responses")
    reasons = {record["response_id"]: record["reason"] for record in rejected}
    assert reasons == {"2": "no_records", "3": "no_records", "9": "failed"}


def test_ingest_downloads_accepts_only_known_tasks(spark, tiny_dir, tmp_path):
    macro.ingest_downloads(spark, tiny_dir, tmp_path, task="macro")
    assert len(read_csv_records(tmp_path / "macro_calendar")) == 180
    with pytest.raises(ValueError, match="Unknown task"):
        macro.ingest_downloads(spark, tiny_dir, task="weather")
