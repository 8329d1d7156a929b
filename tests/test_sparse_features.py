"""Tests for sparse encoding of high-cardinality features and the preprocessor's Spark ML pipeline stage."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from finpanel.models.preprocessor import CATEGORY_LIMIT_SETTING, Preprocessor
from finpanel.models.stages import FeatureEncoder, FeatureEncoderModel
from finpanel.plans.features import fit_preprocessor, prepare_training_data
from finpanel.session import create_small_dataframe
from tests.helpers import assert_matches_sql, assert_rows_equal, settings
from tests.test_plans import NO_BROADCAST_CONF, explain_plan


def vectors_to_arrays(df, column: str = "features"):
    return df.withColumn(column, vector_to_array(column))


@pytest.fixture(scope="module")
def samples(spark):
    """Return samples whose label depends on the sector and whose amounts include nulls and NaNs."""
    amount_expr = "float(CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE id % 17 END) AS `net.amount`"
    return spark.range(300).selectExpr(
        "id",
        amount_expr,
        "nullif(id % 7, 6) AS sector",
        "int(id % 7 IN (1, 2)) AS label",
    )


def test_high_cardinality_does_not_increase_sparse_row_size(spark, tmp_path):
    # Skewed input: a third of the rows share one category.
    df = spark.range(150_000).selectExpr(
        "id",
        "id % 3 AS x",
        "format_string('c%06d', IF(id < 100000, id, 77)) AS code",
        "id % 2 AS flag",
    )
    preprocessor = Preprocessor(("x",), ("code", "flag")).fit(df)
    assert preprocessor.vocabularies == ()
    with pytest.raises(ValueError, match="sparse"):
        preprocessor.transform(df)

    preprocessor.save(spark, str(tmp_path))
    edge_cases_df = create_small_dataframe(
        spark,
        [(-1, None, None, None), (-2, 3, "unseen", 1)],
        "id long, x long, code string, flag long",
    )
    encoded_df = Preprocessor.load(spark, str(tmp_path)).transform(
        df.where("id % 11 = 0").union(edge_cases_df), sparse=True
    )
    expected = [(-1, [0, 78, 100_001], 0.0), (-2, [0, 100_002], 1.0)]
    for n in range(0, 150_000, 11):
        expected.append(
            (n, [0, 1 + (n if n < 100_000 else 77), 100_001 + n % 2], (n % 3 - 1) / 2)
        )
    vectors = dict(encoded_df.collect())
    assert_rows_equal(
        [
            (n, vector.indices.tolist(), float(vector.values[0]))
            for n, vector in vectors.items()
        ],
        expected,
    )
    assert {(vector.size, *set(vector.values[1:])) for vector in vectors.values()} == {
        (100_003, 1.0)
    }
    assert not re.search("Python|Arrow|Pandas|NestedLoop", explain_plan(encoded_df))


def test_vocabulary_too_large_to_broadcast_matches_dense_encoding(spark, monkeypatch):
    schema = "id int, x double, kind string, void string"
    values = zip(
        range(6),
        [1e-300, 0.1, 3.0, None, 7.0, 1e300],
        ["é", "", "😀", "\uffff", "😀", ""],
        [None] * 6,
    )
    train_df = create_small_dataframe(spark, values, schema)
    preprocessor = Preprocessor(("x",), ("void", "kind"))
    test_df = train_df.union(
        create_small_dataframe(
            spark, [(6, -math.inf, None, "a"), (7, math.nan, "new", None)], schema
        )
    )
    dense_model = preprocessor.fit(train_df)

    monkeypatch.setattr("finpanel.models.categories.MAX_BROADCAST_BYTES", 0)
    with settings(spark, {CATEGORY_LIMIT_SETTING: 2, **NO_BROADCAST_CONF}):
        lookup_model = preprocessor.fit(train_df)
        assert "Broadcast" not in explain_plan(
            lookup_model.transform(test_df, sparse=True)
        )
        for model in (dense_model, lookup_model):
            assert (
                sorted(
                    vectors_to_arrays(model.transform(test_df, sparse=True)).collect()
                )
                == dense_model.transform(test_df).collect()
            )
    assert_rows_equal(lookup_model.layout(spark), dense_model.layout(spark))


def test_feature_jobs_match_reference_sql_with_category_lookup_table(spark, tiny_dir):
    with settings(spark, {CATEGORY_LIMIT_SETTING: 3}):
        assert_matches_sql(
            fit_preprocessor(spark, tiny_dir), "fit_preprocessor", tiny_dir
        )
        train_df = prepare_training_data(spark, tiny_dir, sparse=True)
    assert_matches_sql(vectors_to_arrays(train_df), "prepare_training_data", tiny_dir)


@pytest.mark.parametrize("category_limit", [100, 2])
def test_pipeline_round_trip_preserves_vectors_and_predictions(
    spark, samples, tmp_path, category_limit
):
    encoder = FeatureEncoder(
        numericCols=["net.amount"], categoricalCols=["sector"], outputCol="inputs"
    )
    Pipeline(
        stages=[encoder, LogisticRegression(featuresCol="inputs", maxIter=5)]
    ).save(f"{tmp_path}/recipe")
    with settings(spark, {CATEGORY_LIMIT_SETTING: category_limit}):
        model = Pipeline.load(f"{tmp_path}/recipe").fit(samples)
    model.save(f"{tmp_path}/model")
    scored_df = PipelineModel.load(f"{tmp_path}/model").transform(samples)

    assert scored_df.columns[:5] == [*samples.columns, "inputs"]
    columns = ["id", "inputs", "probability"]
    assert sorted(scored_df.select(columns).collect()) == sorted(
        model.transform(samples).select(columns).collect()
    )
    assert scored_df.where("prediction != label").isEmpty()
    cleaned_df = samples.selectExpr(
        "id", "nanvl(`net.amount`, NULL) AS amount", "sector"
    )
    dense_df = (
        Preprocessor(("amount",), ("sector",)).fit(cleaned_df).transform(cleaned_df)
    )
    assert_rows_equal(
        vectors_to_arrays(scored_df.select("id", "inputs"), "inputs"), dense_df
    )


def test_feature_encoder_supports_grid_search(samples):
    encoder = FeatureEncoder(numericCols=["net.amount"])
    grid_search = TrainValidationSplit(
        estimator=Pipeline(stages=[encoder, LogisticRegression(maxIter=3)]),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(encoder.categoricalCols, [[], ["sector"]])
        .build(),
        evaluator=BinaryClassificationEvaluator(),
        seed=0,
    )
    assert grid_search.fit(samples).bestModel.stages[0].preprocessor.categorical == (
        "sector",
    )
    with pytest.raises(ValueError, match="Fit the preprocessor"):
        FeatureEncoderModel().transform(samples)
