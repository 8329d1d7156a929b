"""Jobs that label the panel, split it into train and test sets, and build model features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from finpanel.models.preprocessor import SCALE_SCHEMA, Preprocessor, sketch_scales
from finpanel.models.store import ModelStore
from finpanel.operators import labels, metrics
from finpanel.operators.sequences import SequenceScenario, class_balance
from finpanel.operators.splits import (
    SEQUENCE_TEST_FRACTION,
    TABULAR_TEST_FRACTION,
    ticker_side,
    with_stratified_folds,
)
from finpanel.plans import inputs, samples
from finpanel.plans.registry import job
from finpanel.scenarios import (
    SCENARIO_COLUMNS,
    SCENARIO_SCHEMA,
    SCENARIOS,
    Scenario,
    scenario_of,
)
from finpanel.schemas import NUMERIC_FEATURES, PANEL_KEY
from finpanel.session import run_concurrently, create_small_dataframe
from finpanel.storage import materialize, resolve_run_dir, write_table


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.tabular_samples(spark, data_dir, Scenario()).filter("side = 'train'")


@job
def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every panel row with its forward growth, for all scenarios."""
    return labels.build_labels_by_horizon(inputs.panel(spark, data_dir))


@job
def ticker_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ticker to the train or test split, so that no ticker appears in both."""
    row_counts = (
        inputs.panel(spark, data_dir)
        .groupBy("ticker")
        .agg(count("*").alias("panel_rows"))
    )
    tickers = materialize(row_counts)
    test_fractions = {
        "tabular_side": TABULAR_TEST_FRACTION,
        "sequence_side": SEQUENCE_TEST_FRACTION,
    }
    split_cols = run_concurrently(
        spark, [partial(ticker_side, tickers, frac) for frac in test_fractions.values()]
    )
    return tickers.withColumns(dict(zip(test_fractions, split_cols)))


@job
def fit_preprocessor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    approximate: bool = False,
) -> DataFrame:
    """Fit imputation values, robust scaling parameters and category vocabularies on the training rows.

    Saves the preprocessor under ``models`` and returns one row per feature vector index.
    """
    preprocessor = Preprocessor().fit(
        _load_training_rows(spark, data_dir), approximate=approximate
    )
    ModelStore(spark, f"{resolve_run_dir(spark, output_dir)}/models").save_preprocessor(
        preprocessor
    )
    return preprocessor.layout(spark)


@job
def fit_scaler_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training medians and quartiles with quantile sketches, in two passes regardless of data size."""
    scales = sketch_scales(_load_training_rows(spark, data_dir), NUMERIC_FEATURES)
    return create_small_dataframe(
        spark, [(*stats, stats.scale) for stats in scales], SCALE_SCHEMA
    )


@job
def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: str = "year-ahead",
    threshold: str = "50%",
    small_only: bool = True,
    sparse: bool = False,
) -> DataFrame:
    """Label the panel, split it by ticker and transform every sample into a feature vector.

    Saves the preprocessor under ``models`` and writes ``samples``, partitioned by ``side``. With ``sparse``,
    the features are Spark ML sparse vectors, which support any number of categories.
    """
    run_dir = resolve_run_dir(spark, output_dir)
    samples_df = samples.tabular_samples(
        spark, data_dir, scenario_of(horizon, threshold, small_only)
    )
    fitted = Preprocessor().fit(samples_df.filter("side = 'train'"))
    reloaded = (
        ModelStore(spark, f"{run_dir}/models").save_preprocessor(fitted).preprocessor()
    )
    return write_table(
        reloaded.transform(samples_df, sparse=sparse), f"{run_dir}/samples", ["side"]
    )


@job
def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training samples to stratified 5-fold and 3-fold splits that preserve class proportions."""
    samples_df = samples.tabular_samples(spark, data_dir, Scenario(), features=())
    return with_stratified_folds(samples_df.filter("side = 'train'").drop("side"))


@job
def sequence_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = 4,
    horizon: str = "year-ahead",
    threshold: str = "50%",
    small_only: bool = True,
) -> DataFrame:
    """Build sliding windows of preprocessed quarters for each ticker, each with a forward label."""
    scenario = SequenceScenario(length, scenario_of(horizon, threshold, small_only))
    windows = samples.build_histories(
        spark, data_dir, length, [horizon]
    ).rows.selectExpr(
        *PANEL_KEY,
        "quarter",
        f"{labels.future_column_name('quarter', horizon)} AS target_quarter",
        "side",
        f"{scenario.label} AS label",
        "history",
    )
    return windows.filter("label IS NOT NULL")


@job
def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive rate and class weights of the training windows for all 36 scenarios."""
    outcomes = samples.split_panel(spark, data_dir, SEQUENCE_TEST_FRACTION, features=())
    return class_balance(outcomes.filter("side = 'train'"))


@job
def future_size_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ticker-month by whether its current and future market caps exceed the training median."""
    return samples.build_size_labels(inputs.monthly_caps(spark, data_dir))


def _compute_momentum_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = labels.predict_momentum_baseline(inputs.panel(spark, data_dir))
    scenarios = create_small_dataframe(spark, SCENARIOS, SCENARIO_SCHEMA)
    return metrics.confusion_counts(predictions, SCENARIO_COLUMNS, scenarios)


@job
def screen_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and scores of the momentum baseline (past growth predicts future growth)."""
    return metrics.with_scores(_compute_momentum_counts(spark, data_dir))


@job
def screen_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the momentum baseline's precision, recall and F1, per class and averaged."""
    return metrics.classification_report(
        _compute_momentum_counts(spark, data_dir), SCENARIO_COLUMNS
    )
