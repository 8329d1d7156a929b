"""Test that the price file store parses only new or changed files but returns results for the whole folder."""

from __future__ import annotations

import bz2
import gzip
import random
from datetime import date, timedelta
from pathlib import Path

from finpanel.period import FIRST_DAY_SETTING
from finpanel.plans import market
from finpanel.sources.price_file_store import FolderStatistics, PriceFileStore
from finpanel.sources.price_files import PriceFolder
from tests.helpers import (
    assert_rows_equal,
    read_csv_records,
    write_data_folder,
    settings,
    run_reference_sql,
    corrupt_file,
)
from tests.test_market import make_downloads


def make_price_text(seed: int, num_rows: int = 60) -> str:
    """Return CSV text with synthetic prices for the weeks around the start of 2020."""
    rng = random.Random(seed)
    days = (date(2019, 12, 1) + timedelta(rng.randrange(90)) for _ in range(num_rows))
    return "".join(
        [
            "Date,Close,Volume\n",
            *(f"{day},{rng.randint(1, 999)},{rng.randrange(9999)}\n" for day in days),
        ]
    )


def write_price_files(folder: Path, files: dict[str, str]) -> None:
    for name, content in files.items():
        path = folder / "files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            {".gz": gzip.compress, ".bz2": bz2.compress}.get(path.suffix, bytes)(
                content.encode()
            )
        )


def refresh(spark, folder: Path) -> FolderStatistics:
    return PriceFileStore(spark, f"{folder}/store").refresh(
        PriceFolder.at(spark, f"{folder}/files")
    )


def assert_months(spark, monthly_df, files: dict[str, str], tmp_dir: Path) -> None:
    downloads_df = make_downloads(
        spark,
        "price_file",
        [(Path(name).name, content) for name, content in files.items()],
    )
    expected = run_reference_sql(
        "price_file_monthly_stats",
        write_data_folder(tmp_dir, market_downloads=downloads_df),
    )[1]
    assert_rows_equal(monthly_df.drop("download_id"), [row[1:] for row in expected])


def test_only_new_and_changed_files_are_opened(spark, tmp_path):
    unchanged_files = {"same 100%.us.txt.gz": make_price_text(0), "void.us.txt": ""}
    original_files = {
        "grown.txt": make_price_text(1),
        "cut.txt": make_price_text(2),
        "emptied.txt": make_price_text(3),
        "mended.txt": "Date",
    }
    write_price_files(
        tmp_path, {**unchanged_files, **original_files, "gone.txt": make_price_text(4)}
    )
    assert refresh(spark, tmp_path).parsed == 7

    # Corrupt the unchanged archive so that the refresh fails if it opens it.
    corrupt_file(tmp_path / "files/same 100%.us.txt.gz")
    (tmp_path / "files/gone.txt").unlink()
    updated_files = dict(
        zip(
            [*original_files, "new.txt"],
            [
                make_price_text(1, 90),
                make_price_text(2, 1),
                "",
                make_price_text(5),
                make_price_text(6),
            ],
        )
    )
    write_price_files(tmp_path, updated_files)
    stats = refresh(spark, tmp_path)
    assert stats.parsed == 5
    assert_months(spark, stats.months, unchanged_files | updated_files, tmp_path)
    assert_rows_equal(
        stats.skipped.drop("download_id"),
        [("void.us.txt", "empty"), ("emptied.txt", "empty")],
    )

    rerun_stats = refresh(spark, tmp_path)
    assert rerun_stats.parsed == 0
    assert_rows_equal(rerun_stats.months, stats.months)


def test_files_are_reparsed_after_period_change_or_uncommitted_run(spark, tmp_path):
    (tmp_path / "files").mkdir()
    assert refresh(spark, tmp_path).months.isEmpty()
    write_price_files(tmp_path, files := {"a.txt": make_price_text(0)})
    with settings(spark, {FIRST_DAY_SETTING: "2020-01-01"}):
        assert refresh(spark, tmp_path).months.count() == 2
    assert refresh(spark, tmp_path).parsed == 1
    (tmp_path / "store/load_1/_SUCCESS").unlink()
    stats = refresh(spark, tmp_path)
    assert stats.parsed == 1
    assert_months(spark, stats.months, files, tmp_path)


def test_reads_nested_and_compressed_files_without_name_collisions(spark, tmp_path):
    files = {
        "venue one/a.us.txt": make_price_text(0),
        "venue two/1/a.us.txt": make_price_text(1),
        "venue two/b.us.txt.gz": make_price_text(2),
        "large.us.txt.bz2": make_price_text(3, 100_000),
    }
    write_price_files(
        tmp_path,
        {
            **files,
            "venue two/void.txt.gz": "",
            "venue two/notes.md": make_price_text(4),
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        monthly_df = market.price_file_monthly_stats(
            spark, "", tmp_path / "out", file_dir=f"{tmp_path}/files", nested=True
        )
    assert_months(spark, monthly_df, files, tmp_path)
    skipped_files = read_csv_records(tmp_path / "out/skipped_files")
    assert [(row["name"], row["reason"]) for row in skipped_files] == [
        ("void.txt.gz", "empty")
    ]
