"""Fixtures for a local Spark session and the sample data under ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from finpanel.operators.ordered import GROUP_LIMIT_SETTING
from finpanel.session import apply_planner_defaults, get_session
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_planner_defaults(session)
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path of the 80-company sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the path of the 8-company sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Return the path of a small dataset with nulls and duplicate rows and keys, or skip if it is missing."""
    folder = Path(os.environ["TEST_DATA_DIR"], "odd")
    if not folder.exists():
        pytest.skip("TEST_DATA_DIR has no folder odd")
    return str(folder)


@pytest.fixture(params=["whole groups", "split groups"])
def either_route(request, spark):
    """Run a test with the default group limit, then with groups of more than three rows treated as skewed."""
    with settings(
        spark, {GROUP_LIMIT_SETTING: 3} if request.param == "split groups" else {}
    ):
        yield
