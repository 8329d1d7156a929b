"""Tests for skewed fact joins: a hot filing is joined separately, and the rest are still shuffled only once."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from finpanel.operators.facts import FilingTables, join_report_facts
from finpanel.operators.ordered import GROUP_LIMIT_SETTING
from finpanel.plans import statements
from finpanel.plans.registry import get_all_jobs
from tests.helpers import (
    assert_matches_sql,
    write_data_folder,
    link_data_folder,
    settings,
)
from tests.test_plans import (
    NO_BROADCAST_CONF,
    explain_plan,
    get_shuffle_keys,
    strip_broadcast_branches,
)

SINGLE_HOT_KEY_CONF = {GROUP_LIMIT_SETTING: 3000}


@pytest.fixture(scope="module")
def skewed_dir(spark, tiny_dir, tmp_path_factory) -> str:
    """Return a sample data directory with 100 extra copies of every fact in one filing."""
    tables = FilingTables.load(spark, tiny_dir)
    hot_key = join_report_facts(tables).select(F.max("adsh")).first()[0]
    duplicates = tables.facts.filter(col("adsh") == hot_key).withColumn(
        "copy", expr("explode(sequence(1, 100))")
    )
    input_dir = Path(
        link_data_folder(
            tmp_path_factory.mktemp("skewed"), tiny_dir, without=["filing_num"]
        )
    )
    return write_data_folder(
        input_dir, filing_num=tables.facts.union(duplicates.drop("copy"))
    )


def get_union_branches(plan: str) -> list[str]:
    """Return the two branches of the first Union node in the query plan."""
    lines = strip_broadcast_branches(plan).splitlines()
    union_index = next(i for i, line in enumerate(lines) if line.endswith("Union"))
    union_indent = lines[union_index].index("Union")
    branches = []
    for line in lines[union_index + 1 :]:
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent <= union_indent:
            break
        branches += [""] * (indent == union_indent + 3)
        branches[-1] += f"{line}\n"
    return branches


def test_only_hot_filing_is_isolated(spark, skewed_dir):
    tables = FilingTables.load(spark, skewed_dir)
    assert tables.routes() == [tables]
    with settings(spark, SINGLE_HOT_KEY_CONF):
        regular, hot = tables.routes()
    assert (regular.skewed, hot.skewed, hot.filings.count()) == (False, True, 1)
    assert (
        3 * hot.facts.count()
        > regular.facts.count() + hot.facts.count()
        == tables.facts.count()
    )


@pytest.mark.parametrize(
    "result",
    [
        statements.cash_flow_details,
        lambda spark, path: join_report_facts(FilingTables.load(spark, path)),
    ],
)
def test_non_skewed_filings_are_shuffled_once(spark, skewed_dir, result):
    with settings(spark, NO_BROADCAST_CONF | SINGLE_HOT_KEY_CONF):
        regular_plan, hot_plan = get_union_branches(
            explain_plan(result(spark, skewed_dir))
        )
    assert get_shuffle_keys(regular_plan) == ["adsh"] * 2
    assert len(re.findall(r"BroadcastHashJoin \[adsh.*LeftAnti", regular_plan)) == 2
    assert "adsh, tag, version" in get_shuffle_keys(hot_plan)
    assert "REPARTITION" not in hot_plan


@pytest.mark.parametrize(
    "name",
    ["fact_store_build", "standardize_cash_flow", "frequent_tags", "as_filed_income"],
)
def test_skew_handling_preserves_results(spark, skewed_dir, name):
    with settings(spark, SINGLE_HOT_KEY_CONF):
        assert_matches_sql(get_all_jobs()[name](spark, skewed_dir), name, skewed_dir)
