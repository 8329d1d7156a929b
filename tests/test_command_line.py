"""Test running jobs by name from the command line."""

from __future__ import annotations

import pytest

from finpanel.__main__ import main
from finpanel.plans.registry import get_all_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_all_jobs())


def test_passes_options_to_job_and_saves_result(spark, tiny_dir, tmp_path):
    main(
        [
            "market_cap_slices",
            tiny_dir,
            "--set",
            "ends=2",
            "--set",
            "offset=3",
            "--save",
            f"{tmp_path}/rows",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 2 + 2 + 10


def test_writes_files_to_output_directory(spark, tiny_dir, tmp_path, capsys):
    main(["company_ticker_list", tiny_dir, "--output", str(tmp_path)])
    assert "ticker" in capsys.readouterr().out
    assert (tmp_path / "company_tickers/_SUCCESS").exists()


def test_unknown_jobs_are_rejected():
    with pytest.raises(SystemExit):
        main(["make_money", "data"])
