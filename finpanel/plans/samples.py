"""Labelled samples shared by the feature, training and serving jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from finpanel.models.preprocessor import Preprocessor
from finpanel.models.shards import with_targets
from finpanel.operators import metrics
from finpanel.operators.labels import label_above_median, forward_label, with_outcomes
from finpanel.operators.panel import with_quarter_of_year
from finpanel.operators.sequences import with_history
from finpanel.operators.splits import (
    SEQUENCE_TEST_FRACTION,
    TABULAR_TEST_FRACTION,
    ticker_side,
)
from finpanel.plans import inputs
from finpanel.scenarios import HORIZONS, SCENARIOS, Scenario
from finpanel.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, PANEL_KEY
from finpanel.sources.delimited import write_csv
from finpanel.storage import materialize, write_table

FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES


class PreparedSamples(NamedTuple):
    """Rows with feature vectors or histories, and the fitted preprocessor that produced them."""

    rows: DataFrame
    preprocessor: Preprocessor


def split_panel(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float,
    horizons: Sequence[str] = tuple(HORIZONS),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Materialize the panel with ``features`` and outcomes, and add a per-ticker train/test split as ``side``."""
    panel = with_quarter_of_year(inputs.panel(spark, data_dir))
    unused_columns = set(panel.columns) - {
        *PANEL_KEY,
        "quarter",
        "small_cap",
        *features,
    }
    df = materialize(with_outcomes(panel, horizons).drop(*unused_columns))
    return df.withColumn("side", ticker_side(df, test_fraction))


def tabular_samples(
    spark: SparkSession,
    data_dir: str,
    scenario: Scenario,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return the rows that have a non-null forward label, with ``side``, ``label`` and the raw features."""
    split_df = split_panel(
        spark, data_dir, TABULAR_TEST_FRACTION, [scenario.horizon], features
    )
    labelled_df = split_df.selectExpr(
        *PANEL_KEY, "side", f"{forward_label(scenario)} AS label", *features
    )
    return labelled_df.filter("label IS NOT NULL")


def vectorize(df: DataFrame) -> PreparedSamples:
    """Add feature vectors to both splits, fitting the scaling and encoding on the training split only."""
    preprocessor = Preprocessor().fit(df.filter("side = 'train'"))
    return PreparedSamples(preprocessor.transform(df), preprocessor)


def vectorize_scenarios(panel: DataFrame) -> PreparedSamples:
    """Build feature vectors for a split panel, with each scenario's forward label in ``targets``."""
    preprocessor = Preprocessor().fit(panel.filter("side = 'train'"))
    features_df = preprocessor.transform(
        with_targets(panel, map(forward_label, SCENARIOS))
    )
    return PreparedSamples(
        materialize(features_df.select(*PANEL_KEY, "side", "features", "targets")),
        preprocessor,
    )


def build_histories(
    spark: SparkSession,
    data_dir: str,
    sequence_length: int,
    horizons: Sequence[str] = tuple(HORIZONS),
    test_fraction: float = SEQUENCE_TEST_FRACTION,
) -> PreparedSamples:
    """Return every panel row with its outcomes and a ``history`` of up to ``sequence_length`` quarters."""
    features_df, preprocessor = vectorize(
        split_panel(spark, data_dir, test_fraction, horizons)
    )
    return PreparedSamples(with_history(features_df, sequence_length), preprocessor)


def build_training_windows(df: DataFrame, target_exprs: Sequence[str]) -> DataFrame:
    """Materialize the training histories that have at least one target from the SQL ``target_exprs``."""
    return materialize(
        with_targets(df, target_exprs).select(*PANEL_KEY, "side", "history", "targets")
    )


def get_checkpoint_dir(output_dir: str | None) -> str | None:
    """Return the training checkpoint directory, or None without ``output_dir``, since such a run cannot resume."""
    return f"{output_dir}/training_progress" if output_dir else None


def build_size_labels(monthly_caps: DataFrame) -> DataFrame:
    """Assign ticker-months to train/test splits and label their size now and one to three years ahead."""
    months = materialize(monthly_caps.select("ticker", "month_end", "avg_cap"))
    return label_above_median(
        months.withColumn("side", ticker_side(months, TABULAR_TEST_FRACTION))
    )


def publish_predictions(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write the predictions, along with the scores and classification report for the test split."""
    saved_predictions = write_table(predictions, f"{output_dir}/predictions")
    counts = materialize(
        metrics.confusion_counts(saved_predictions.filter("side = 'test'"))
    )
    write_csv(metrics.with_scores(counts), f"{output_dir}/test_scores")
    write_csv(metrics.classification_report(counts), f"{output_dir}/test_report")
    return saved_predictions
