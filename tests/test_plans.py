"""Test the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import col, greatest, lit

from finpanel.operators.facts import FilingTables, join_report_facts
from finpanel.operators.joins import join_aggregated
from finpanel.plans import inputs, statements
from finpanel.plans.registry import get_all_jobs
from finpanel.streaming.facts import join_fact_batch, write_bucketed_lines
from tests.helpers import settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.maxMetadataStringLength": 2000,
}


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def strip_broadcast_branches(plan: str) -> str:
    """Return the plan without the subtrees that build its small broadcast tables."""
    kept_lines, broadcast_indent = [], None
    for line in plan.splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if broadcast_indent is None or indent <= broadcast_indent:
            kept_lines.append(line)
            broadcast_indent = indent if "BroadcastExchange" in line else None
    return "\n".join(kept_lines)


def get_shuffle_keys(plan: str) -> list[str]:
    return sorted(
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\),", plan)
    )


def test_panel_shuffles_each_large_table_once_by_company(spark, tiny_dir):
    with settings(spark, NO_BROADCAST_CONF):
        large_table_plan = explain_plan(inputs.panel(spark, tiny_dir)).split(
            "BroadcastExchange"
        )[0]
    assert get_shuffle_keys(large_table_plan) == ["adsh"] * 2 + ["cik"] * 4


def test_standardization_prunes_scans_and_shuffles_only_by_filing(spark, tiny_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = explain_plan(statements.cash_flow_details(spark, tiny_dir))
    assert get_shuffle_keys(strip_broadcast_branches(plan)) == ["adsh"] * 2
    assert "EqualTo(stmt,CF)" in plan
    assert "EqualTo(uom,USD)" in plan
    assert "footnote" not in plan
    assert "plabel" not in plan


@pytest.mark.parametrize(("broadcast_filings", "shuffles"), [(100_000, 2), (1, 4)])
def test_facts_and_lines_are_shuffled_once_by_filing(
    spark, tiny_dir, monkeypatch, broadcast_filings, shuffles
):
    monkeypatch.setattr(
        "finpanel.operators.facts.MAX_BROADCAST_ROWS", broadcast_filings
    )
    with settings(spark, NO_BROADCAST_CONF):
        plan = explain_plan(join_report_facts(FilingTables.load(spark, tiny_dir)))
    assert get_shuffle_keys(strip_broadcast_branches(plan)) == ["adsh"] * shuffles


@pytest.mark.parametrize(
    "name",
    [
        "forward_labels",
        "combined_monthly_prices",
        "quarterly_cap_rollup",
        "record_holder_history",
    ],
)
def test_relational_jobs_avoid_python_udfs_and_cross_joins(spark, tiny_dir, name):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        explain_plan(get_all_jobs()[name](spark, tiny_dir)),
    )


def test_join_aggregated_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(0, 20_000, 1, 8).withColumn(
        "key", greatest("id", lit(15_000))
    )
    with settings(spark, {**NO_BROADCAST_CONF, **skew_join_conf}):
        joined_df = join_aggregated(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in explain_plan(joined_df)


def test_fact_batch_join_prunes_buckets_and_filters_filings_before_shuffle(
    spark, tiny_dir, tmp_path
):
    tables = FilingTables.load(spark, tiny_dir)
    lines_df = write_bucketed_lines(tables, f"{tmp_path}/stored_lines", buckets=16)
    adsh, bucket = lines_df.select("adsh", "bucket").first()
    with settings(spark, NO_BROADCAST_CONF):
        plan = explain_plan(
            join_fact_batch(
                tables.facts.where(col("adsh") == adsh), lines_df, buckets=16
            )
        )
    pre_shuffle_plan = plan[: plan.index("stored_lines")].rsplit(
        "Exchange hashpartitioning", 1
    )[1]
    assert re.search(r"BroadcastHashJoin \[adsh.*LeftSemi", pre_shuffle_plan)
    assert re.search(rf"PartitionFilters: \[[^\]]*\(bucket#\d+ = {bucket}\)", plan)
    assert "adsh, ddate" not in get_shuffle_keys(plan)
