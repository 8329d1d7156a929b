"""Tests for job output locations and session configuration handling."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from finpanel.session import (
    PLANNER_DEFAULTS,
    apply_planner_defaults,
    get_shuffle_defaults,
)
from finpanel.sources.delimited import write_csv
from finpanel.storage import resolve_run_dir, get_shared_dir, write_table
from tests.helpers import settings


def test_each_run_gets_unique_dir_on_shared_storage(spark, tmp_path):
    get_shared_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": tmp_path}):
            first_dir = resolve_run_dir(spark, None)
            second_dir = resolve_run_dir(spark, None)
    assert first_dir != second_dir
    assert first_dir.startswith(f"file:{tmp_path}/")


def test_relative_output_dir_resolves_to_absolute_path(spark):
    run_dir = resolve_run_dir(spark, "results/")
    assert run_dir.startswith("file:/")
    assert run_dir.endswith("/results")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_planner_defaults_do_not_override_user_config(spark):
    key, default = next(iter(PLANNER_DEFAULTS.items()))
    user_value = "false" if default == "true" else "true"
    with settings(spark, {key: user_value}):
        apply_planner_defaults(spark)
        assert spark.conf.get(key) == user_value


@pytest.mark.parametrize("write", [write_table, write_csv])
def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path, write):
    notes_path = tmp_path / "panel/notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    for existing_path in (notes_path.parent, notes_path):
        with pytest.raises(FileExistsError):
            write(spark.range(3), str(existing_path))
    assert notes_path.read_text() == "keep"


def test_rerun_overwrites_its_own_incomplete_table(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/panel")
    (tmp_path / "panel/_SUCCESS").unlink()
    assert write_table(spark.range(5), f"{tmp_path}/panel").count() == 5


def test_shuffle_partitions_scale_with_cluster_unless_configured():
    def get_partition_defaults(cores: int, conf: dict) -> list[str]:
        session = SimpleNamespace(
            sparkContext=SimpleNamespace(defaultParallelism=cores), conf=conf
        )
        return list(get_shuffle_defaults(session).values())

    assert get_partition_defaults(4000, {}) == ["64000"]
    assert (
        get_partition_defaults(8, {})
        == get_partition_defaults(4000, {"spark.sql.shuffle.partitions": "500"})
        == []
    )
