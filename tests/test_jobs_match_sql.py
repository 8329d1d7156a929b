"""Tests that every job with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

import pytest

from finpanel.operators.ordered import GROUP_LIMIT_SETTING
from finpanel.plans import sql
from finpanel.plans.inputs import REUSE_SETTING
from finpanel.plans.registry import get_all_jobs
from tests.helpers import assert_matches_sql, link_data_folder, settings

JOBS = {name: job for name, job in get_all_jobs().items() if name in sql.names()}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", ["build_panel", "sequence_windows", "expanding_folds"])
def test_splitting_skewed_groups_preserves_results(spark, data_dir, name):
    with settings(spark, {GROUP_LIMIT_SETTING: 10}):
        assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize(
    ("builder", "source", "reader"),
    [
        ("build_financials", "cash_flows", "cross_section_means"),
        ("build_panel", "cash_flows", "forward_labels"),
        ("fact_store_build", "filing_num", "prepare_statement_facts"),
        ("price_batch_ingest", "price_bars", "quarterly_price_rollup"),
    ],
)
def test_job_reuses_upstream_output_without_source_table(
    spark, tiny_dir, tmp_path, builder, source, reader
):
    with settings(spark, {REUSE_SETTING: tmp_path}):
        JOBS[builder](spark, tiny_dir, tmp_path)
        dir_without_source = link_data_folder(
            tmp_path / "data", tiny_dir, without=[source]
        )
        assert_matches_sql(JOBS[reader](spark, dir_without_source), reader, tiny_dir)


@pytest.mark.parametrize(
    "name", ["monthly_market_cap", "cap_history_daily", "build_panel"]
)
def test_results_do_not_depend_on_session_config(spark, tiny_dir, name):
    conf_overrides = {
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 3,
    }
    with settings(spark, conf_overrides):
        assert_matches_sql(JOBS[name](spark, tiny_dir), name, tiny_dir)
