"""Tests for the panel operators on synthetic company data, and for the jobs that persist the panel."""

from __future__ import annotations

import random
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from finpanel.operators.financials import merge_statements
from finpanel.operators.market_caps import build_cap_series
from finpanel.operators.panel import diff_panels
from finpanel.period import FIRST_DAY_SETTING, LAST_DAY_SETTING, Period
from finpanel.plans import panel as jobs
from finpanel.plans import sql
from finpanel.schemas import MEASURES, SERVING_SCHEMA, double_columns_ddl
from finpanel.session import create_small_dataframe
from finpanel.sources.bundles import load_bundle
from finpanel.sources.panel_files import PRICE_HEADERS
from finpanel.sources.panel_store import PanelStore
from finpanel.sources.tables import STATEMENT_TABLES, load
from finpanel.sources.warehouse import load_table
from finpanel.standardize.statements import CASH_FLOW
from finpanel.storage import compute_bucket, materialize
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    read_csv_records,
    write_data_folder,
    connect_duckdb,
    file_stamps,
    link_data_folder,
    settings,
    corrupt_file,
    table,
)

QUARTER_ENDS = [
    day.date() for day in pd.date_range("2019-01-01", "2024-06-30", freq="QE")
]


@pytest.mark.parametrize(
    ("fy", "year_to_date", "quarters"),
    [
        ([1, 1, 1, 1, 2], [10, 25, 45, 70, 12], [10, 15, 20, 25, 12]),
        ([1, 1, 1, 1], [10, None, 45, 70], [10, None, 45, 25]),
        ([None, None], [10, 25], [10, 25]),
    ],
)
def test_converts_year_to_date_amounts_to_quarterly(spark, fy, year_to_date, quarters):
    records = [
        {
            "adsh": str(day),
            "date": day,
            "fy": year,
            "revenues": amount,
            "cash_change": amount,
        }
        for day, year, amount in zip(QUARTER_ENDS, fy, year_to_date)
    ]
    defaults = {"cik": 1, "name": "Acme", "filed": 1, "ddate": 1}
    statements = {
        code: table(spark, name, records * 2, **defaults)
        for code, name in STATEMENT_TABLES.items()
    }
    merged_df = merge_statements(
        statements, table(spark, "filing_sub", []), quarterly_cash_flows=True
    )
    expected = [
        (day, amount, amount, "na") for day, amount in zip(QUARTER_ENDS, quarters)
    ]
    assert_rows_equal(
        merged_df.select("date", "revenues", "cash_change", "sic_2d"), expected
    )


def test_growth_lags_by_row_and_is_null_for_zero_denominator(spark):
    caps = [100.0, 150.0, None, 0.0, 50.0, 300.0]
    caps_ddl = double_columns_ddl(f"`{day}`" for day in QUARTER_ENDS[: len(caps)])
    matrix_df = create_small_dataframe(
        spark,
        [(1, "A", *caps), (None, "B", *caps)],
        f"cik bigint, ticker string, {caps_ddl}",
    )
    rows = build_cap_series(matrix_df).orderBy("date").collect()
    assert [row.mc_qtr_growth_pct for row in rows] == [None, 0.5, -1, None, 5]
    assert [row.mc_yr_growth_pct for row in rows] == [None, None, None, None, 2]


@pytest.fixture(scope="module")
def untidy_companies(spark, tiny_dir, tmp_path_factory):
    """Generate companies with missing, duplicate and conflicting reports, and shared or duplicate tickers."""
    rng = random.Random(5)
    statements = {name: [] for name in STATEMENT_TABLES.values()}
    matrix_rows = []
    for cik in range(40):
        report_dates = QUARTER_ENDS[:: rng.choice([1, 1, 2])]
        for day, (name, records) in (
            (day, item) for day in report_dates for item in statements.items()
        ):
            filing = {
                "adsh": f"{cik}-{day}",
                "cik": cik,
                "date": day,
                "fy": day.year if cik % 7 else None,
            }
            for _ in range(
                rng.choices([0, 1, 2], [1, 60, 12 if day.year == 2024 else 1])[0]
            ):
                amounts = {
                    measure: rng.choice([None, float("nan"), 1, 2, 3])
                    for measure in MEASURES
                }
                records += [{**filing, **amounts}] * rng.choice([1, 1, 2])
        for _ in range(rng.choice([1, 1, 2])):
            caps = [
                rng.choices([None, 0, 200, 900, 3000], [1, 2, 20, 20, 20])[0]
                for _ in QUARTER_ENDS
            ]
            matrix_rows += [(cik, rng.choice("AaB"), True, *caps)] * rng.choice(
                [1, 1, 1, 2]
            )
    input_dir = tmp_path_factory.mktemp("untidy")
    link_data_folder(input_dir, tiny_dir, without=[*statements, "cap_matrix"])
    caps_ddl = double_columns_ddl(f"cap_{day:%Y_%m_%d}" for day in QUARTER_ENDS)
    return write_data_folder(
        input_dir,
        cap_matrix=create_small_dataframe(
            spark, matrix_rows, f"cik bigint, ticker string, active boolean, {caps_ddl}"
        ),
        **{
            name: table(spark, name, rows, name="Acme", filed=1, ddate=1)
            for name, rows in statements.items()
        },
    )


def test_panel_matches_sql_on_dirty_data(spark, untidy_companies, either_route):
    panel_df = jobs.build_panel(spark, untidy_companies)
    assert (
        panel_df.groupBy("cik", "ticker", "quarter").count().where("count > 1").count()
        > 0
    )
    assert_matches_sql(panel_df, "build_panel", untidy_companies)


def test_reads_statements_from_csv_with_index_column(spark, tiny_dir, tmp_path):
    for name in STATEMENT_TABLES.values():
        pd.read_parquet(f"{tiny_dir}/{name}.parquet", dtype_backend="pyarrow").to_csv(
            tmp_path / f"{name}.csv"
        )
    merged_df = jobs.build_financials(
        spark, tiny_dir, tmp_path / "out", csv_dir=str(tmp_path)
    )
    assert_matches_sql(merged_df, "build_financials", tiny_dir)
    assert (
        len(read_csv_records(tmp_path / "out/companies"))
        == merged_df.select("cik").distinct().count()
    )


@pytest.fixture
def company_files(tmp_path):
    """Write four years of CSV data for one company: YTD amounts grow by 10 per quarter and 2020-Q2 has no prices."""
    report_dates = QUARTER_ENDS[:16]
    filings_pdf = pd.DataFrame(
        {
            "adsh": map(str, report_dates),
            "date": report_dates,
            "fy": [float(day.year) for day in report_dates],
        }
    )
    filings_pdf = filings_pdf.assign(
        cik=7,
        name=' Acme, "Inc."\nÖ',
        form="10-Q",
        fye="1231",
        fp="Q",
        filed=1,
        ddate=1,
        qtrs=1,
    )
    for name in STATEMENT_TABLES.values():
        filings_pdf.assign(**dict.fromkeys(MEASURES, [10, 20, 30, 40] * 4)).to_csv(
            tmp_path / f"{name}.csv"
        )
    filings_pdf.assign(sic=2834.0, afs="").to_csv(tmp_path / "filing_sub.csv")
    macro_data = {
        "Date": ["2019-03-01"],
        "GDP": 1.5,
        "interest_rate": "NaN",
        "unemployment_rate": 4,
        "median_cpi": None,
    }
    pd.DataFrame(macro_data).to_csv(tmp_path / "economy.csv", index=False)
    caps = dict(
        zip(map(str, report_dates), [100, 1500, 100, 0, 150, 2300, 151, 50] + [100] * 8)
    )
    pd.DataFrame([{"CIK": 7, "TICKER": "Ab", **caps, "venue": "X"}]).to_csv(
        tmp_path / "cap_matrix.csv", index=False
    )
    price_rows = [
        ("AB", f"{day:%Y-%m}", 3, 60, 6, 0.5)
        for day in report_dates
        if str(day) != "2020-06-30"
    ]
    price_rows += [
        ("AB", "2019-01", 6, 10, 1, None),
        ("AB", "2019-02", None, 20, 2, 0.25),
    ]
    pd.DataFrame(price_rows, columns=list(PRICE_HEADERS.values())).to_csv(
        tmp_path / "prices.csv", index=False
    )
    return tmp_path


def test_panel_from_files_drops_year_when_quarter_has_no_prices(
    spark, company_files, either_route
):
    build = partial(
        jobs.panel_from_files,
        spark,
        company_files,
        company_files / "out",
        macro=f"{company_files}/economy.csv",
    )
    first, second, *rest = build().orderBy("row_no").collect()
    assert len(rest) == 14
    assert (first.name, first.sic_2d, first.afs, first.gdp, first.interest_rate) == (
        ' Acme, "Inc."\nÖ',
        "28",
        None,
        1.5,
        None,
    )
    assert (
        second.revenues,
        second.cash_change,
        second.gdp,
        second.mc_qtr_growth_pct,
    ) == (10, 20, None, 14)

    rows_with_prices = (
        build(monthly_prices=f"{company_files}/prices.csv", quarterly_cash_flows=True)
        .orderBy("row_no")
        .collect()
    )
    assert [(row.row_no, row.year) for row in rows_with_prices] == list(
        enumerate([2019] * 4 + [2021] * 4 + [2022] * 4, 1)
    )
    assert (*rows_with_prices[0][-3:], rows_with_prices[1].cash_change) == (
        4.5,
        30,
        0.375,
        10,
    )


def test_diff_panels_ignores_row_numbers_and_is_null_safe(spark):
    def make_panel_df(*rows: tuple):
        measures_ddl = double_columns_ddl(
            [
                "assets",
                "revenues",
                "net_income",
                "operating_total",
                "market_cap",
                "cash",
            ]
        )
        schema = f"cik bigint, ticker string, row_no int, name string, quarter string, {measures_ddl}"
        records = [
            {"row_no": n, "quarter": quarter, "cash": cash}
            for n, (quarter, cash) in enumerate(rows, 1)
        ]
        return table(spark, schema, records, cik=1, ticker="A", name="Acme")

    before_df = make_panel_df(("Q1", 1), ("Q2", None), ("Q3", 3), ("Q4", 4))
    after_df = make_panel_df(
        ("Q2", None), ("Q3", None), ("Q4", 4), ("Q4", 5), ("Q5", 5)
    )
    changes_df = diff_panels(before_df, after_df).select(
        "quarter", "rows_before", "rows_after", "change", "row_no"
    )
    matched_rows = [
        ("Q2", 1, 1, "same", 1),
        ("Q3", 1, 1, "changed", 2),
        ("Q4", 1, 2, "changed", 3),
    ]
    assert_rows_equal(
        changes_df,
        [("Q1", 1, 0, "removed", None), *matched_rows, ("Q5", 0, 1, "added", 5)],
    )


def test_refresh_processes_only_new_archives_and_resumes_after_interruption(
    spark, data_dir, panel_of_filings, tmp_path
):
    def run_refresh(batch_name: str, archive_filter: str):
        input_dir = Path(
            link_data_folder(tmp_path / batch_name, data_dir, without=["filing_sub"])
        )
        batch_dir = write_data_folder(
            input_dir,
            filing_sub=load(spark, data_dir, "filing_sub").where(archive_filter),
        )
        return jobs.refresh_panel(spark, batch_dir, tmp_path).collect()

    store_dir = tmp_path / "panel_store"
    store = PanelStore(spark, str(store_dir))
    assert {row.change for row in run_refresh("history", "archive < '2022'")} == {
        "added"
    }
    file_metadata = file_stamps(store_dir)
    changes = run_refresh("news", "archive > '2022'")
    (store_dir / "ledger/run=2/_SUCCESS").unlink()
    assert max(store.archives()) == "2021q4"
    assert sum(row.rows_before for row in changes) == store.panel().count()

    assert_rows_equal(run_refresh("resumed", "true"), changes)
    assert_rows_equal(store.panel(), panel_of_filings)
    assert_matches_sql(
        store.statements(CASH_FLOW).drop("fired"), "standardize_cash_flow", data_dir
    )
    assert file_metadata.items() < (file_metadata := file_stamps(store_dir)).items()
    assert_rows_equal(run_refresh("again", "true"), changes)
    assert file_stamps(store_dir) == file_metadata


def test_single_company_refresh_reads_and_writes_only_its_bucket(
    spark, data_dir, panel_of_filings, tmp_path
):
    cik = min(row[0] for row in panel_of_filings if "2023-Q1" in row)
    store_dir = tmp_path / "panel_store"
    late_archive_col = when(
        (col("cik") == cik) & (col("archive") > "2021"), "2025q1"
    ).otherwise(col("archive"))
    filings_df = load(spark, data_dir, "filing_sub").withColumn(
        "archive", late_archive_col
    )
    input_dir = Path(
        link_data_folder(tmp_path / "data", data_dir, without=["filing_sub"])
    )
    store = PanelStore(spark, str(store_dir))
    jobs.refresh_panel(
        spark,
        write_data_folder(input_dir, filing_sub=filings_df.where("archive < '2025'")),
        tmp_path,
    )
    before_df = materialize(store.panel())
    bucket = f"bucket={create_small_dataframe(spark, [(cik,)], 'cik bigint').select(compute_bucket('cik', 16)).first().bucket}"
    other_bucket_files = {
        path: path.read_bytes()
        for path in store_dir.glob("panel/*/*/*.parquet")
        if path.parent.name != bucket
    }
    for path in other_bucket_files:
        corrupt_file(path)

    changes_df = jobs.refresh_panel(
        spark,
        write_data_folder(input_dir, filing_sub=filings_df.where("archive > '2025'")),
        tmp_path,
    )
    assert [
        bucket_dir.name for bucket_dir in store_dir.glob("panel/run=2/bucket=*")
    ] == [bucket]
    assert {
        row.cik for row in spark.read.parquet(f"{store_dir}/changes/run=2").collect()
    } == {cik}
    for path, content in other_bucket_files.items():
        path.write_bytes(content)
    assert other_bucket_files
    assert_rows_equal(store.panel(), panel_of_filings)
    assert_rows_equal(changes_df, diff_panels(before_df, store.panel()))


@pytest.fixture(scope="module")
def panel_of_filings(spark, data_dir):
    connection = connect_duckdb(data_dir)
    query_names = (
        "standardize_balance_sheet",
        "standardize_income_statement",
        "standardize_cash_flow",
    )
    for name, query_name in zip(STATEMENT_TABLES.values(), query_names):
        column_exprs = {
            "coreg": "NULL",
            "report": "0",
            "qtrs": "0",
            "ddate": "strftime(date, '%Y%m%d')::INT",
        }
        select_list = ", ".join(
            f"{column_exprs.get(column, column)} AS {column}"
            for column in table(spark, name, []).columns
        )
        query = (
            f"SELECT {select_list} FROM ({sql.statement(query_name)}) WHERE exported"
        )
        connection.execute(f"CREATE OR REPLACE VIEW {name} AS {query}")
    expected = connection.sql(sql.statement("build_panel")).fetchall()
    assert expected
    return expected


def test_filings_to_panel_resumes_after_interruption(
    spark, data_dir, panel_of_filings, tmp_path
):
    expected = panel_of_filings
    assert_rows_equal(jobs.filings_to_panel(spark, data_dir, tmp_path), expected)

    (tmp_path / "statements/CF/manifest.json").unlink()
    (tmp_path / "filings_panel/_SUCCESS").unlink()
    completed_stage_dirs = [
        tmp_path / stage for stage in ("fact_store", "statements/BS", "statements/IS")
    ]
    file_metadata = list(map(file_stamps, completed_stage_dirs))
    assert_rows_equal(jobs.filings_to_panel(spark, data_dir, tmp_path), expected)
    assert list(map(file_stamps, completed_stage_dirs)) == file_metadata
    assert_rows_equal(jobs.filings_to_panel(spark, data_dir, tmp_path), expected)


def test_filings_to_panel_ingests_new_archives(spark, tiny_dir, tmp_path):
    input_dir = tmp_path / "data"
    filings_df = load(spark, tiny_dir, "filing_sub")
    link_data_folder(input_dir, tiny_dir, without=["filing_sub"])
    for archive_filter in ("archive < '2021'", "archive > '2021'"):
        jobs.filings_to_panel(
            spark,
            write_data_folder(input_dir, filing_sub=filings_df.where(archive_filter)),
            tmp_path,
        )
    balance_sheets_df = load_bundle(spark, f"{tmp_path}/statements/BS").results
    assert_matches_sql(balance_sheets_df, "standardize_balance_sheet", tiny_dir)
    assert (tmp_path / "filings_panel/_from_run_2").exists()


def test_publish_serving_table_is_idempotent(spark, tiny_dir, tmp_path):
    for _ in range(2):
        published_df = jobs.publish_serving_table(spark, tiny_dir, tmp_path)
        assert_matches_sql(published_df, "publish_serving_table", tiny_dir)


def test_load_table_validates_schema(spark, tmp_path):
    valid_df = table(spark, SERVING_SCHEMA, [{"ticker": "A"}])
    for invalid_df in (
        valid_df.drop("qtr"),
        valid_df.withColumn("qtr", valid_df.small_cap),
        valid_df.withColumn("more", valid_df.qtr),
    ):
        with pytest.raises(ValueError, match="do not fit"):
            load_table(invalid_df, "fitting", SERVING_SCHEMA, replace=True)
    assert not spark.catalog.tableExists("fitting")
    report = load_table(
        valid_df, "fitting", SERVING_SCHEMA, replace=False, path=str(tmp_path)
    )
    assert (report.rows, report.columns) == (1, 52)


def test_label_grid_export_partitions_by_scenario(spark, tiny_dir, tmp_path):
    grid_df = jobs.label_grid_export(spark, tiny_dir, tmp_path)
    assert len(list((tmp_path / "screens").glob("scenario=*"))) == 12
    exported_records = read_csv_records(tmp_path / "screens/scenario=year-ahead_30_all")
    expected_df = grid_df.where(
        "horizon = 'year-ahead' AND threshold = '30%' AND NOT small_only"
    )
    assert exported_records
    assert_rows_equal(
        [record.values() for record in exported_records],
        expected_df.select("ticker", "quarter"),
    )


def test_reads_period_from_session_config(spark, data_dir, tiny_dir):
    with settings(
        spark, {FIRST_DAY_SETTING: "2015-01-01", LAST_DAY_SETTING: "2021-09-30"}
    ):
        assert Period.of(spark).open_quarters == ["2021-Q1", "2021-Q2", "2021-Q3"]
        assert jobs.build_panel(spark, data_dir).selectExpr(
            "min(year)", "max(year)"
        ).first() == (2015, 2021)
    with settings(spark, {LAST_DAY_SETTING: "2024-12-31"}):
        assert Period.of(spark).open_quarters == []
        assert jobs.build_panel(spark, tiny_dir).selectExpr("max(year)").first() == (
            2023,
        )


def test_growth_screen_rejects_unknown_horizon(spark, tiny_dir):
    with pytest.raises(ValueError, match="Unknown horizon"):
        jobs.growth_screen(spark, tiny_dir, horizon="decade-ahead")
