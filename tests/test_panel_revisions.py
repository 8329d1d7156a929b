"""Test that changes to market caps, macro series or the period rebuild only the affected parts of a stored panel."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from finpanel.operators.facts import FilingTables
from finpanel.operators.panel import PanelSources, assemble_panel, diff_panels
from finpanel.operators.revisions import (
    compute_cap_digests,
    symmetric_difference,
    find_outdated_companies,
)
from finpanel.period import LAST_DAY_SETTING, Period
from finpanel.plans import inputs
from finpanel.session import create_small_dataframe
from finpanel.sources.panel_store import PanelStore
from finpanel.sources.tables import load
from finpanel.standardize.statements import KINDS, get_exported_rows
from finpanel.storage import materialize
from tests.helpers import assert_rows_equal, settings


@pytest.mark.parametrize(
    ("other", "day"),
    [
        (Period(), None),
        (Period(last_day=date(2024, 9, 30)), date(2024, 7, 1)),
        (Period(last_day=date(2024, 12, 31)), date(2024, 1, 1)),
        (Period(last_day=date(2022, 12, 31)), date(2023, 1, 1)),
        (Period(last_day=date(2022, 3, 31)), date(2022, 1, 1)),
        (Period(first_day=date(2012, 1, 1)), date(2010, 1, 1)),
    ],
)
def test_first_difference_returns_earliest_affected_date(other, day):
    assert Period().first_difference(other) == other.first_difference(Period()) == day


def test_revision_affects_companies_reporting_in_or_after_revised_quarter(spark):
    schema = "cik bigint, ticker string, cap_2020_03_31 double"
    before_df = create_small_dataframe(
        spark, [(cik, "A", 1.0) for cik in range(1, 9)], schema
    )
    # By CIK: 1 is unchanged, 2 corrected, 3 duplicated, 4 renamed, 5 nulled, 6 and 7 gain a quarter, 8 is deleted.
    rows = [
        (1, "A", 1.0, None),
        (2, "A", 2.0, None),
        *[(3, "A", 1.0, None)] * 3,
        (4, "B", 1.0, None),
    ]
    rows += [
        (5, "A", None, None),
        (6, "A", 1.0, 9.0),
        (7, "A", 1.0, 9.0),
        (None, "A", 1.0, 1.0),
    ]
    after_df = create_small_dataframe(spark, rows, f"{schema}, cap_2020_06_30 double")
    filing_rows = [
        *((cik, 20200131) for cik in range(1, 9)),
        (6, 20200331),
        (7, 20200430),
        (9, None),
    ]
    filings_df = create_small_dataframe(spark, filing_rows, "cik bigint, period int")

    revisions_df = symmetric_difference(
        compute_cap_digests(before_df), compute_cap_digests(after_df)
    )
    assert_rows_equal(
        find_outdated_companies(filings_df, revisions_df, None), zip([2, 3, 4, 5, 7, 8])
    )
    assert_rows_equal(
        find_outdated_companies(filings_df, revisions_df.limit(0), date(2020, 3, 31)),
        zip([6, 7]),
    )


def test_incremental_refresh_matches_full_rebuild_after_each_revision(
    spark, data_dir, tmp_path
):
    tables = FilingTables.load(spark, data_dir)
    store = PanelStore(spark, str(tmp_path))
    macro_df, caps_df = materialize(inputs.months(spark, data_dir)), load(
        spark, data_dir, "cap_matrix"
    )
    store.refresh(tables, macro_df, caps_df)
    statements = {
        code: materialize(get_exported_rows(kind, store.statements(kind)))
        for code, kind in KINDS.items()
    }

    def refresh_and_get_change_types() -> set[str]:
        before_df = store.panel()
        store.refresh(tables, macro_df, caps_df)
        assert_rows_equal(
            store.panel(),
            assemble_panel(PanelSources(statements, tables.filings, macro_df, caps_df)),
        )
        assert_rows_equal(
            report := store.changes().collect(), diff_panels(before_df, store.panel())
        )
        return {row.change for row in report} - {"same"}

    cik = store.panel().filter("quarter = '2018-Q2'").select(F.min("cik")).first()[0]
    caps_df = caps_df.withColumn(
        "cap_2018_06_30", expr(f"cap_2018_06_30 * IF(cik = {cik}, 2, 1)")
    )
    assert refresh_and_get_change_types() == {"changed"}
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/companies/run=2"), [(cik,)])
    assert len(list(tmp_path.glob("panel/run=2/bucket=*"))) == 1

    macro_df = macro_df.filter("date != '2021-12-31'")
    assert refresh_and_get_change_types() == {"changed"}

    # Once 2024 is a closed year, it is dropped as incomplete because it has only two quarters.
    with settings(spark, {LAST_DAY_SETTING: "2024-12-31"}):
        assert refresh_and_get_change_types() == {"removed"}
        store.refresh(tables, macro_df, caps_df.withColumn("cap_2024_12_31", lit(1.0)))
    assert store.finished_runs() == 4
