"""Test that the id Bloom filter has no false negatives and drops most other rows before the shuffle."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from finpanel.llm.id_filter import (
    MAX_FILTER_BYTES,
    filter_by_ids,
    build_bloom_predicate,
)
from finpanel.llm.quality import fit_log_ratios, fit_on_trusted_ids
from finpanel.session import create_small_dataframe
from tests.helpers import assert_rows_equal, settings
from tests.llm.corpus import documents, make_edge_case_rows
from tests.test_plans import explain_plan

IDS = [-3, -2, 0, 12, 12, 13, 30, 100, 999, None]


@pytest.mark.parametrize(
    ("max_bytes", "most_others"), [(MAX_FILTER_BYTES, 1800), (8, 180_000)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives_unless_saturated(
    spark, max_bytes, most_others
):
    df = spark.range(-100_000, 100_000).selectExpr(
        "id AS doc_id", "id % 10 = 0 AS member"
    )
    might_contain = build_bloom_predicate(df.filter("member"), 20_000, max_bytes)
    match_counts = dict(df.filter(might_contain).groupBy("member").count().collect())
    assert match_counts[True] == 20_000
    assert most_others / 10 < match_counts[False] <= most_others


def test_filter_by_ids_is_exact_and_prefilters_before_shuffle(spark):
    docs_df = documents(spark, make_edge_case_rows())
    ids_df = create_small_dataframe(spark, zip(IDS), "doc_id int")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        filtered_df = filter_by_ids(docs_df, ids_df, 1)
        plan = explain_plan(filtered_df)
    assert plan.index("Exchange hashpartitioning") < plan.index("ArrowEvalPython")
    assert_rows_equal(filtered_df, docs_df.filter(col("doc_id").isin(IDS)))
    assert filter_by_ids(docs_df, ids_df.limit(0), 0).isEmpty()
    assert filter_by_ids(docs_df.limit(0), ids_df, len(IDS)).isEmpty()


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_quality_ratios_match_with_and_without_broadcasting_trusted_ids(
    spark, max_broadcast
):
    docs_df = documents(spark, make_edge_case_rows())
    ids_df = create_small_dataframe(spark, zip(IDS), "doc_id int")
    expected = fit_log_ratios(docs_df, col("doc_id").isin(IDS))
    assert expected.any()
    np.testing.assert_array_equal(
        fit_on_trusted_ids(docs_df, ids_df, max_broadcast), expected
    )
