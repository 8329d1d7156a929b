"""Tests that high-cardinality aggregations scale task count, rather than task size, with the input."""

from __future__ import annotations

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, input_file_block_start

from finpanel.operators import as_filed
from finpanel.operators.facts import FilingTables
from finpanel.operators.ordered import TASK_ROWS_SETTING, limited_reads
from finpanel.operators.profiling import census
from finpanel.plans.filings import as_filed_income, first_reported_income
from finpanel.schemas import TABLE_SCHEMAS
from tests.helpers import spy_on, settings, table
from tests.test_plans import NO_BROADCAST_CONF, explain_plan


@pytest.fixture(autouse=True)
def ten_rows_per_task(spark):
    with settings(spark, NO_BROADCAST_CONF | {TASK_ROWS_SETTING: 10}):
        yield


def get_fixed_partition_counts(df) -> list[int]:
    return [
        int(count)
        for count in re.findall(r", (\d+)\), REPARTITION_BY_NUM", explain_plan(df))
    ]


def make_thirty_filings(spark, stmt: str, tag: str) -> FilingTables:
    filings = [{"adsh": str(i)} for i in range(30)]
    tag_fields = {"tag": tag, "version": "us-gaap/2020"}
    amounts = [{**filing, "value": float(filing["adsh"])} for filing in filings]
    return FilingTables(
        table(spark, TABLE_SCHEMAS["filing_sub"], filings),
        table(
            spark,
            TABLE_SCHEMAS["filing_num"],
            amounts,
            ddate=20201231,
            qtrs=0,
            uom="USD",
            **tag_fields,
        ),
        table(
            spark,
            TABLE_SCHEMAS["filing_pre"],
            filings,
            stmt=stmt,
            inpth=0,
            negating=0,
            **tag_fields,
        ),
        table(
            spark,
            TABLE_SCHEMAS["filing_tag"],
            [tag_fields],
            datatype="monetary",
            custom=0,
            tlabel=tag,
        ),
    )


def test_fact_presentation_join_limits_partition_size(spark):
    presented_df = as_filed.get_presented_facts(
        make_thirty_filings(spark, "BS", "Assets")
    )
    assert get_fixed_partition_counts(presented_df) == [6, 6]
    assert sorted(row.value for row in presented_df.collect()) == list(range(30))


def test_balance_sheet_pivot_limits_partition_size(spark):
    tables = make_thirty_filings(spark, "BS", "Assets")
    pivoted_df = as_filed.balance_sheets(
        as_filed.get_presented_amounts(tables), tables.filings
    )
    assert get_fixed_partition_counts(pivoted_df) == [3]
    assert sorted(row.assets for row in pivoted_df.collect()) == list(range(30))


def test_income_period_pivot_limits_partition_size(spark):
    tables = make_thirty_filings(spark, "IS", "Revenues")
    pivoted_df = as_filed.pivot_income_periods(
        as_filed.get_presented_amounts(tables), tables.filings
    )
    assert get_fixed_partition_counts(pivoted_df) == [3]
    assert sorted(row.revenues for row in pivoted_df.collect()) == list(range(30))


def test_duplicate_profiling_limits_partition_size(spark):
    counts_df = census(
        spark.range(50).selectExpr("nullif(id % 40, 0) AS cik"), {"companies": "cik"}
    )
    assert get_fixed_partition_counts(counts_df) == [5]
    assert tuple(counts_df.first()) == (50, 10, 2, 39)


def test_large_fact_file_is_split_across_tasks(spark, tmp_path):
    tables = make_thirty_filings(spark, "IS", "Revenues")
    pq.write_table(tables.facts.toArrow(), tmp_path / "facts.parquet", row_group_size=5)
    facts_df = spark.read.parquet(str(tmp_path)).withColumn(
        "value", input_file_block_start().cast("double")
    )
    pivoted_df = as_filed.pivot_income_periods(
        as_filed.get_presented_amounts(replace(tables, facts=facts_df)), tables.filings
    )
    assert [
        row_count for _, row_count in pivoted_df.groupBy("revenues").count().collect()
    ] == [5] * 6


@pytest.mark.parametrize(
    ("chosen", "within"), [(None, "320"), ("1g", "320"), ("100b", "100")]
)
def test_max_partition_bytes_is_only_lowered_and_is_restored_after_failure(
    spark, chosen, within
):
    key = "spark.sql.files.maxPartitionBytes"
    with settings(spark, {key: chosen} if chosen else {}):
        with pytest.raises(RuntimeError, match=f"^{within}$"), limited_reads(spark):
            raise RuntimeError(spark.conf.get(key))
        assert spark.conf.get(key, None) == chosen


def test_tag_frequency_count_uses_multiple_tasks(spark, monkeypatch):
    tables = make_thirty_filings(spark, "IS", "Revenues")
    spark_context = spark.sparkContext
    materialize_calls = spy_on(monkeypatch, as_filed, "materialize")
    first_reported_df = as_filed.get_first_reported_amounts(
        as_filed.pivot_income_periods(
            as_filed.get_presented_amounts(tables), tables.filings
        )
    )
    assert [(row.filings, row.revenues) for row in first_reported_df.collect()] == [
        (30, 0)
    ]

    spark_context.setLocalProperty("spark.jobGroup.id", "tag counts")
    try:
        as_filed.compute_tag_frequencies(materialize_calls[0][1])
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    spark_context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark_context.statusTracker()
    distinct_filings_job = tracker.getJobInfo(
        sorted(tracker.getJobIdsForGroup("tag counts"))[1]
    )
    assert tracker.getStageInfo(max(distinct_filings_job.stageIds)).numTasks > 1


def test_missing_tag_summary_does_not_broadcast_filings(spark):
    tables = make_thirty_filings(spark, "IS", "Revenues")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        summary_df = as_filed.summarize_missing_tags(
            as_filed.get_presented_amounts(tables), tables.filings
        )
        assert [tuple(row) for row in summary_df.collect()] == [(0, 30, True)]
        assert "BroadcastHashJoin [adsh" not in explain_plan(summary_df)


@pytest.mark.parametrize("income", [as_filed_income, first_reported_income])
def test_income_jobs_limit_output_partition_size_despite_low_shuffle_partitions(
    spark, monkeypatch, income
):
    tables = make_thirty_filings(spark, "IS", "Revenues")
    filings_df = tables.filings.withColumn("cik", col("adsh").cast("bigint"))
    monkeypatch.setattr(
        FilingTables, "load", lambda *_: replace(tables, filings=filings_df)
    )
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with settings(
        spark, {"spark.sql.shuffle.partitions": 1, initial_partitions_key: 1}
    ):
        partitions = income(spark, "unused").rdd.glom().collect()
        assert spark.conf.get(initial_partitions_key) == "1"
    assert max(map(len, partitions)) <= 10
    assert sorted(
        (row.cik, row.revenues) for partition in partitions for row in partition
    ) == [(cik, cik) for cik in range(30)]
