"""Tests for yearly walk-forward validation: standalone model parity, look-ahead leakage and skipped years."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from finpanel.models.classifiers import fit_classifiers, to_training_set
from finpanel.models.preprocessor import Preprocessor
from finpanel.models.walk_forward import walk_forward
from finpanel.operators.labels import forward_label, with_outcomes
from finpanel.operators.panel import with_quarter_of_year
from finpanel.plans import inputs
from finpanel.scenarios import Scenario
from finpanel.schemas import PANEL_KEY
from finpanel.storage import materialize
from tests.helpers import assert_rows_equal

FAST_BOOSTING_PARAMS = {"trees": 6, "learning_rate": 0.3, "depth": 3}


@pytest.fixture(scope="module")
def panel(spark, data_dir):
    return materialize(inputs.panel(spark, data_dir).where("year >= 2020"))


def test_matches_model_trained_on_prior_years_without_future_leakage(panel):
    scenario = Scenario("quarter-ahead", "30%", small_only=False)
    history_df = with_outcomes(
        with_quarter_of_year(panel.where("year < 2022"))
    ).withColumn("label", expr(forward_label(scenario)))
    train_df = materialize(history_df.where("label IS NOT NULL"))
    preprocessor = Preprocessor().fit(train_df)
    (reference_model,) = fit_classifiers(
        "trees",
        to_training_set(preprocessor.transform(train_df)),
        **FAST_BOOSTING_PARAMS,
    )
    expected_df = reference_model.predict(
        preprocessor.transform(with_quarter_of_year(panel.where("year = 2022")))
    )

    future_overrides = {
        "mc_qtr_growth_pct": expr("IF(year < 2022, mc_qtr_growth_pct, 9D)"),
        "assets": expr("IF(year <= 2022, assets, -assets)"),
        "afs": expr("IF(year <= 2022, afs, '0-NEW')"),
    }
    predictions = (
        walk_forward(
            panel.withColumns(future_overrides), scenario, **FAST_BOOSTING_PARAMS
        )
        .where("year = 2022")
        .collect()
    )
    assert_rows_equal(
        [(*row[:3], row.probability) for row in predictions],
        expected_df.select(*PANEL_KEY, "probability"),
    )
    assert np.ptp([row.probability for row in predictions]) > 0.01


def test_years_without_both_classes_are_skipped(panel):
    result_df = walk_forward(panel.withColumn("small_cap", lit(0)), Scenario())
    assert result_df.collect() == []
    assert result_df.dtypes[-3:] == [
        ("probability", "double"),
        ("prediction", "int"),
        ("rank", "bigint"),
    ]
