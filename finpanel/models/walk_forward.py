"""Walk-forward backtesting: each year is scored by a model trained only on data available before that year."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from finpanel.models.base import Classifier
from finpanel.models.boosting import fit_independent_boosted_trees
from finpanel.models.classifiers import to_training_set
from finpanel.models.preprocessor import Preprocessor
from finpanel.models.shards import TrainingSet
from finpanel.operators.labels import (
    forward_label,
    future_column_name,
    future_growth,
    with_outcomes,
)
from finpanel.operators.ordered import number_rows
from finpanel.operators.panel import with_quarter_of_year
from finpanel.operators.sets import stack
from finpanel.scenarios import Scenario
from finpanel.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, PANEL_KEY
from finpanel.session import run_concurrently, create_small_dataframe
from finpanel.storage import materialize

_PREDICTION_SCHEMA = """
    cik bigint, ticker string, row_no int, year int, quarter string, train_samples bigint, train_positives bigint,
    future_growth double, label int, probability double, prediction int"""


def walk_forward(panel_df: DataFrame, scenario: Scenario, **hyperparams) -> DataFrame:
    """Score each year whose training data has both classes, and ``rank`` rows by probability within each quarter.

    Each year's model trains on the rows, across all shares, whose outcome is dated before that year. Imputation
    values, scales, categories and tree splits are fitted on those rows only, which prevents look-ahead bias. All
    yearly models are trained in the same Spark passes. ``hyperparams`` are passed to the boosted trees.
    """
    spark = panel_df.sparkSession
    horizon = scenario.horizon
    samples_df = materialize(
        with_outcomes(with_quarter_of_year(panel_df), [horizon]).selectExpr(
            *PANEL_KEY,
            "year",
            "quarter",
            f"{future_growth(horizon)} AS future_growth",
            f"{forward_label(scenario)} AS label",
            f"int(left({future_column_name('quarter', horizon)}, 4)) AS outcome_year",
            *NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES,
        )
    )

    def prepare_training_set(year: int) -> tuple[Preprocessor, TrainingSet]:
        train_df = samples_df.filter(
            col("label").isNotNull() & (col("outcome_year") < year)
        )
        preprocessor = Preprocessor().fit(train_df)
        return preprocessor, to_training_set(
            materialize(preprocessor.transform(train_df))
        )

    def predict_year(
        year: int,
        preprocessor: Preprocessor,
        training_set: TrainingSet,
        model: Classifier,
    ) -> DataFrame:
        (stats,) = training_set.targets
        scored_df = model.predict(
            preprocessor.transform(
                samples_df.filter(col("year") == year).drop("outcome_year")
            )
        )
        return scored_df.withColumns(
            {
                "train_samples": lit(stats.samples),
                "train_positives": lit(stats.positives),
            }
        )

    yearly_dfs = [create_small_dataframe(spark, [], _PREDICTION_SCHEMA)]
    if years := _get_trainable_years(samples_df):
        preprocessors, training_sets = zip(
            *run_concurrently(
                spark, [partial(prepare_training_set, year) for year in years]
            )
        )
        yearly_dfs += map(
            predict_year,
            years,
            preprocessors,
            training_sets,
            fit_independent_boosted_trees(training_sets, **hyperparams),
        )
    predictions_df = materialize(
        stack(yearly_dfs).withColumn("doubt", -col("probability"))
    )
    return number_rows(predictions_df, ["quarter"], ["doubt", *PANEL_KEY], "rank").drop(
        "doubt"
    )


def _get_trainable_years(samples_df: DataFrame) -> list[int]:
    """Return the panel years for which both classes have an outcome dated in an earlier year."""
    earliest_outcomes = (
        samples_df.groupBy("year", "label")
        .agg(F.min("outcome_year").alias("known_in"))
        .collect()
    )

    def get_classes_before(year: int) -> set[int]:
        return {
            row.label
            for row in earliest_outcomes
            if row.label is not None and row.known_in < year
        }

    return sorted(
        year
        for year in {row.year for row in earliest_outcomes}
        if len(get_classes_before(year)) == 2
    )
