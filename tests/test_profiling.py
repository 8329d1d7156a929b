"""Test quantiles, correlations and profiles against NumPy and pandas."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from finpanel.operators import profiling
from finpanel.operators.correlation import pairwise_correlations
from finpanel.operators.quantiles import exact_quantiles
from finpanel.plans.profiling import approx_tag_profile, profile_table
from finpanel.session import create_small_dataframe
from finpanel.sources.tables import nan_to_null
from tests.helpers import assert_rows_equal, read_csv_records


@pytest.fixture(scope="module")
def awkward() -> pd.DataFrame:
    rng, size = np.random.default_rng(0), 20_000
    pdf = pd.DataFrame(
        {
            "heavy": rng.standard_cauchy(size) * 1e9,
            "mostly_zero": np.where(rng.random(size) < 0.7, 0, rng.normal(size=size)),
            "gappy": np.where(
                rng.random(size) < 0.5, np.nan, 1e9 + rng.normal(size=size)
            ),
            "constant": 0.1,
            "empty": np.nan,
        }
    )
    return pdf.assign(partly_constant=np.where(pdf.gappy.isna(), pdf.heavy, 0.3))


def test_quantiles_are_exact(spark, awkward, either_route):
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    quantiles = exact_quantiles(
        nan_to_null(spark.createDataFrame(awkward)), list(awkward), probabilities
    )
    assert set(quantiles) == set(awkward) - {"empty"}
    for column, values in quantiles.items():
        np.testing.assert_allclose(
            values, awkward[column].quantile(probabilities), rtol=1e-14
        )


def test_correlations_use_pairwise_complete_rows(spark, awkward):
    expected = []
    for a, b in combinations(sorted(awkward), 2):
        pair_pdf = awkward[[a, b]].dropna()
        has_variance = (pair_pdf.nunique() > 1).all()
        expected.append(
            (
                a,
                b,
                len(pair_pdf),
                float(np.corrcoef(pair_pdf.T)[0, 1]) if has_variance else None,
            )
        )
    assert_rows_equal(
        pairwise_correlations(
            nan_to_null(spark.createDataFrame(awkward)), list(awkward)
        ),
        expected,
    )


def test_profiles_columns_of_empty_table(spark):
    empty_df = create_small_dataframe(spark, [], "a double, b double, text string")
    assert_rows_equal(
        pairwise_correlations(empty_df, ["a", "b"]), [("a", "b", 0, None)]
    )
    assert_rows_equal(
        profiling.profile_nulls(empty_df),
        [("a", 0, None, 1), ("b", 0, None, 2), ("text", 0, None, 3)],
    )
    summary_df = profiling.describe(empty_df, ["a"], ["text"])
    assert_rows_equal(summary_df, [(name, 0, *[None] * 10) for name in ("a", "text")])
    assert profiling.compute_box_plot_statistics(empty_df, ["a"]).isEmpty()


def test_last_histogram_bin_includes_upper_bound(spark):
    df = create_small_dataframe(
        spark, [(0.0, 5.0), (10.0, 5.0), (None, 5.0)], "spread double, flat double"
    )
    expected = [("spread", 0, 0.0, 5.0, 1), ("spread", 1, 5.0, 10.0, 1)]
    expected += [("flat", 0, 5.0, 5.0, 3), ("flat", 1, 5.0, 5.0, 0)]
    assert_rows_equal(
        profiling.compute_histograms(df, ["spread", "flat"], bins=2), expected
    )


def test_tag_sketches_stay_within_error_bounds(spark, data_dir):
    facts_pdf = pd.read_parquet(f"{data_dir}/filing_num.parquet")
    profile = {row.tag: row for row in approx_tag_profile(spark, data_dir).collect()}
    assert set(profile) == set(facts_pdf.tag.dropna())
    for tag, tag_pdf in facts_pdf.groupby("tag"):
        values, row = (
            np.sort(tag_pdf.value[tag_pdf.uom == "USD"].dropna()),
            profile[tag],
        )
        assert (row.fact_rows, row.usd_values) == (len(tag_pdf), len(values))
        assert row.filings == pytest.approx(tag_pdf.adsh.nunique(), rel=0.05, abs=2)
        for probability, estimate in {
            0.25: row.q1,
            0.5: row.median,
            0.75: row.q3,
        }.items():
            rank_errors = np.abs(
                np.flatnonzero(values == estimate) + 1 - probability * len(values)
            )
            assert (
                rank_errors.min() <= 0.01 * len(values) + 1
                if len(values)
                else estimate is None
            )


def test_any_table_can_be_profiled(spark, tiny_dir, tmp_path):
    path = f"{tiny_dir}/price_bars.parquet"
    bars_pdf = pd.read_parquet(path)
    stats_by_column = {
        row.column_name: row for row in profile_table(spark, path, tmp_path).collect()
    }
    assert stats_by_column["close"].median == pytest.approx(bars_pdf.close.median())
    assert stats_by_column["ticker"].top_value == bars_pdf.ticker.mode()[0]
    assert read_csv_records(tmp_path / "profile/census")[0]["row_count"] == str(
        len(bars_pdf)
    )
    assert len(read_csv_records(tmp_path / "profile/correlations")) == 3
