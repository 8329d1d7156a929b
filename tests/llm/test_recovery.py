"""Test that multi-step jobs return the same rows when all executor state is lost between steps."""

from __future__ import annotations

from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import RDD

import corpus_pipeline
from finpanel.llm import queries
from tests.helpers import assert_rows_equal


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle outputs and remove all cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split():
        # Spark's ContextCleaner may have removed the shuffle since it was listed.
        with suppress(Py4JJavaError):
            tracker.unregisterAllMapAndMergeOutput(int(shuffle_id))
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job",
    [
        queries.simhash_near_dedup,
        queries.ppm_scoring,
        queries.best_fit_packing,
        queries.token_file_round_trip,
        queries.embedding_near_dedup,
        queries.license_scan,
        queries.html_extraction,
        queries.personal_data_scan,
        queries.embedding_whitening,
        corpus_pipeline.run,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, tiny_dir, monkeypatch, job):
    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            result = action(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return wrapper

    expected = job(spark, tiny_dir).collect()
    df_class = type(spark.range(0))
    for cls, name in [
        (df_class, "checkpoint"),
        (df_class, "collect"),
        (df_class, "toArrow"),
        (RDD, "treeAggregate"),
    ]:
        monkeypatch.setattr(cls, name, with_executor_loss(getattr(cls, name)))
    result_df = job(spark, tiny_dir)
    for _ in range(2):
        assert_rows_equal(result_df, expected)
