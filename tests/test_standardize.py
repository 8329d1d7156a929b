"""Tests for standardization rules on handcrafted filings, and on random filings against the reference SQL."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from finpanel.plans import statements as jobs
from finpanel.plans.registry import get_all_jobs
from finpanel.session import create_small_dataframe
from finpanel.sources.bundles import load_bundle
from finpanel.standardize import audit
from finpanel.standardize.statements import (
    BALANCE_SHEET,
    CASH_FLOW,
    INCOME_STATEMENT,
    KINDS,
)
from finpanel.standardize.validation import check_identities
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    read_csv_records,
    write_data_folder,
    write_filing_folder,
    run_reference_sql,
    table,
)


def derive_items_and_rules(spark, kind, **values):
    qtrs = 0 if kind is BALANCE_SHEET else 4
    rows = [(kind.code, "a", qtrs, tag, float(value)) for tag, value in values.items()]
    items_df = kind.derive_items(
        create_small_dataframe(
            spark, rows, "stmt string, adsh string, qtrs int, tag string, value double"
        )
    )
    return items_df.first(), {
        (row.rule, row.item) for row in audit.rule_trace(kind, items_df).collect()
    }


def test_corrects_swapped_assets_and_derives_missing_items(spark):
    balance_sheet, applied_rules = derive_items_and_rules(
        spark,
        BALANCE_SHEET,
        Assets=40,
        AssetsCurrent=60,
        AssetsNoncurrent=100,
        StockholdersEquity=30,
    )
    assert (
        balance_sheet.assets,
        balance_sheet.assets_noncurrent,
        balance_sheet.liabilities,
        balance_sheet.liabilities_current,
    ) == (100, 40, 70, 70)
    assert {
        ("swap", "assets"),
        ("identity", "liabilities"),
        ("lone", "liabilities_current"),
    } <= applied_rules
    assert "assets_current" not in {item for _, item in applied_rules}


def test_corrects_income_tax_sign(spark):
    pretax_tag = "IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest"
    income, applied_rules = derive_items_and_rules(
        spark,
        INCOME_STATEMENT,
        **{pretax_tag: 100},
        IncomeTaxExpenseBenefit=-20,
        ProfitLoss=80,
    )
    assert (
        income.income_tax,
        income.net_income,
        income.minority_income,
        income.revenues,
    ) == (20, 80, 0, None)
    assert ("sign", "income_tax") in applied_rules


def test_adds_missing_discontinued_operations_to_total(spark):
    cash_flow, applied_rules = derive_items_and_rules(
        spark,
        CASH_FLOW,
        NetCashProvidedByUsedInOperatingActivities=10,
        CashProvidedByUsedInOperatingActivitiesDiscontinuedOperations=3,
        CashPeriodIncreaseDecrease=13,
    )
    assert (
        cash_flow.operating_continuing,
        cash_flow.operating_total,
        cash_flow.investing_total,
    ) == (10, 13, 0)
    assert ("mix_up", "operating_total") in applied_rules


@pytest.mark.parametrize(
    ("values", "revenues", "rule"),
    [
        ({"Revenues": 9, "SalesRevenueNet": 1}, 9, None),
        ({"SalesRevenueNet": 9, "SalesRevenueGoodsNet": 1}, 9, "rename"),
        ({"SalesRevenueGoodsNet": 5, "SalesRevenueServicesGross": 4}, 9, "sum"),
        ({"SalesRevenueGoodsNet": 5, "SalesRevenueGoodsGross": 6}, 5, "part"),
        (
            {
                "RevenueFromContractWithCustomerIncludingAssessedTax": 9,
                "ExciseAndSalesTaxes": 2,
            },
            7,
            "net_of_tax",
        ),
        ({"InvestmentIncomeInterest": 3}, 3, "fallback"),
    ],
)
def test_revenue_derivation_logs_matching_rule(spark, values, revenues, rule):
    income, applied_rules = derive_items_and_rules(
        spark,
        INCOME_STATEMENT,
        **values,
        GrossProfit=2,
        ResearchAndDevelopmentExpense=1,
    )
    assert (income.revenues, income.cost_of_revenue, income.operating_income) == (
        revenues,
        revenues - 2,
        1,
    )
    assert applied_rules - {(rule, "revenues")} == {
        ("identity", "cost_of_revenue"),
        ("part", "operating_expenses"),
        ("identity", "operating_income"),
        ("zero", "discontinued_income"),
    }
    assert rule is None or (rule, "revenues") in applied_rules


def test_cash_flow_rule_trace_is_complete(spark, tmp_path):
    activities = {"Operating": 10, "Financing": -4, "Investing": -3}
    amounts = [
        *(
            (f"NetCashProvidedByUsedIn{name}Activities", 4, value)
            for name, value in activities.items()
        ),
        ("EffectOfExchangeRateOnCash", 4, 1),
        ("CashPeriodIncreaseDecrease", 4, 4),
        ("Depreciation", 4, 2),
        ("Depreciation", 4, 8),
        ("Depletion", 4, 3),
        ("PaymentsOfDividendsCommonStock", 4, 6),
        ("Cash", 0, 50),
    ]
    folder = write_filing_folder(
        spark, tmp_path, [{"adsh": "a"}], [("a", "CF", *amount) for amount in amounts]
    )
    (details,) = jobs.cash_flow_details(spark, folder).collect()
    reported = {
        name: value
        for name, value in details.asDict().items()
        if isinstance(value, float)
    }
    assert reported == {
        "depreciation_depletion_and_amortization": 5,
        "payments_of_dividends": -6,
        "closing_cash": 50,
    }

    corrections = [
        ("duplicate", "Depreciation"),
        ("direction", "PaymentsOfDividendsCommonStock"),
    ]
    expected = [
        *corrections,
        ("rename", "exchange_effect"),
        ("fallback", "cash_change"),
        ("sum", "depreciation_depletion_and_amortization"),
        ("part", "payments_of_dividends"),
        ("closing_balance", "closing_cash"),
        ("fallback", "closing_cash"),
        *(("lone", f"{name.lower()}_continuing") for name in activities),
        *(("zero", f"{name.lower()}_discontinued") for name in activities),
    ]
    assert_rows_equal(
        jobs.income_cash_rule_audit(spark, folder).select("rule", "item"), expected
    )
    jobs.standardize_cash_flow(spark, folder, tmp_path / "out")
    fact_log_df = load_bundle(spark, f"{tmp_path}/out/statements/CF").fact_log
    assert_rows_equal(
        fact_log_df, [("a", 4, *correction, "FACT", 1) for correction in corrections]
    )


def test_error_classes(spark):
    cases = [
        (1000, 1000, 0),
        (1000, 995, 1),
        (1000, 990, 5),
        (1000, 950, 10),
        (1000, 900, 100),
        (0, 1, 100),
    ]
    cases.append((1000, None, -1))
    records = [
        {"report": n, "assets": case[0], "assets_current": case[1]}
        for n, case in enumerate(cases)
    ]
    checks_df = check_identities(
        {"BS": table(spark, "balance_sheets", records, assets_noncurrent=0)}, ["report"]
    )
    assert_rows_equal(
        checks_df.filter("identity_no = 1").select("report", "error_class"),
        enumerate(c[2] for c in cases),
    )


@pytest.fixture(scope="module")
def random_filings(spark, tmp_path_factory):
    """Write filings with random subsets of all known tags, using small amounts so that sums often coincide."""
    rng = random.Random(3)

    def extract_tags(recipe) -> list[str]:
        expressions = [
            *recipe.readings.values(),
            *(
                source.reading
                for sources in recipe.sources.values()
                for source in sources
            ),
        ]
        return sorted(set(re.findall(r"'(\w+)'", " ".join(expressions))))

    tags_by_stmt = {code: extract_tags(kind.recipe) for code, kind in KINDS.items()}
    tags_by_stmt["BS"] += [
        "TemporaryEquityOther",
        "RedeemableNoncontrollingInterestOther",
        "Goodwill",
    ]
    tags_by_stmt["IS"] += ["CostOfGoodsSoldOther", "CostOfServicesOther", "COGS"]
    tags_by_stmt["EQ"] = [
        "StockholdersEquity",
        "ProfitLoss",
        "NetIncomeLoss",
        "Dividends",
    ]
    filings, facts, lines = [], [], []
    for i in range(1500):
        adsh, density = f"filing-{i}", rng.choice([0.05, 0.15, 0.4, 0.8])
        period = rng.choice([20200331] * 8 + [20201231, 20200231, None])
        attributes = {
            "name": f"name {i % 3}",
            "fp": rng.choice(["Q1", "Q2", "FY", None]),
        }
        filings.append({"adsh": adsh, "cik": i % 5, "period": period, **attributes})
        for stmt, tag in (
            (stmt, tag)
            for stmt in tags_by_stmt
            for tag in tags_by_stmt[stmt]
            if rng.random() < density
        ):
            for _ in range(rng.choice([1, 1, 1, 2])):
                qtrs = {"BS": 0, "CF": rng.choice([2, 2, 2, 2, 0, 5])}.get(stmt, 2)
                value = rng.choice([-2, -1, 0, 1, 1, 2, 3, None, float("nan")])
                facts.append(
                    {
                        "adsh": adsh,
                        "tag": tag,
                        "ddate": period or 0,
                        "qtrs": qtrs,
                        "value": value,
                    }
                )
                lines.append(
                    {"adsh": adsh, "tag": tag, "stmt": stmt, "line": rng.randrange(3)}
                )
    tags = [{"tag": tag} for names in tags_by_stmt.values() for tag in names]
    common_fields = {"version": "us-gaap/2020", "archive": "2020q2"}
    return write_data_folder(
        tmp_path_factory.mktemp("filings"),
        filing_sub=table(
            spark,
            "filing_sub",
            filings,
            form="10-Q",
            fye="1231",
            fy=2020,
            filed=1,
            **common_fields,
        ),
        filing_num=table(spark, "filing_num", facts, uom="USD", **common_fields),
        filing_pre=table(
            spark, "filing_pre", lines, report=1, inpth=0, negating=0, **common_fields
        ),
        filing_tag=table(
            spark,
            "filing_tag",
            tags,
            custom=0,
            datatype="monetary",
            tlabel="label",
            **common_fields,
        ),
    )


@pytest.mark.parametrize(
    "name",
    [
        "standardize_balance_sheet",
        "standardize_income_statement",
        "standardize_cash_flow",
        "balance_rule_trace",
        "as_filed_income",
        "as_filed_equity",
    ],
)
def test_random_filings_match_reference_sql(spark, random_filings, name):
    assert_matches_sql(
        get_all_jobs()[name](spark, random_filings), name, random_filings
    )


@pytest.mark.parametrize("name", ["prepare_statement_facts", "as_filed_balance_sheet"])
def test_skew_handling_does_not_change_results(
    spark, random_filings, name, either_route
):
    assert_matches_sql(
        get_all_jobs()[name](spark, random_filings), name, random_filings
    )


def test_bundle_round_trips_and_loads_only_when_complete(spark, data_dir, tmp_path):
    balance_sheets_df = jobs.standardize_balance_sheet(spark, data_dir, tmp_path)
    folder = tmp_path / "statements/BS"
    bundle = load_bundle(spark, str(folder))
    assert_rows_equal(bundle.results, balance_sheets_df)
    assert_matches_sql(bundle.rule_log, "balance_rule_trace", data_dir)
    assert (
        sum(row.row_count for row in bundle.validation.collect())
        == 4 * balance_sheets_df.count()
    )
    assert (
        len(read_csv_records(folder / "export"))
        == balance_sheets_df.filter("exported").count()
    )

    (folder / "manifest.json").write_text("")
    with pytest.raises(FileNotFoundError):
        load_bundle(spark, str(folder))


def test_rule_usage_matches_trace_counts(spark, data_dir):
    num_sheets = len(run_reference_sql("balance_sheet_items", data_dir)[1])
    counts = Counter(
        row[1:] for row in run_reference_sql("balance_rule_trace", data_dir)[1]
    )
    usage = jobs.balance_rule_usage(spark, data_dir).collect()
    assert_rows_equal(
        [row[:5] for row in usage],
        [(*key, count, count / num_sheets) for key, count in counts.items()],
    )
    assert all(row.description.endswith(".") for row in usage)


def test_all_income_and_cash_flow_rules_are_applied_and_counted(
    spark, random_filings, tmp_path
):
    trace = jobs.income_cash_rule_audit(spark, random_filings, tmp_path).collect()
    counts = Counter((row.stmt, row.rule, row.item) for row in trace)
    kinds = (INCOME_STATEMENT, CASH_FLOW)
    expected_rules = {
        (kind.code, rule.name, item)
        for kind in kinds
        for rule, item in kind.recipe.effects
    }
    assert {
        (row.stmt, row.rule, row.item) for row in trace if row.phase != "FACT"
    } == expected_rules
    corrections = [
        (stmt, adsh, qtrs, rule, tag, "FACT")
        for stmt, adsh, qtrs, tag, _, *correction_counts in run_reference_sql(
            "prepare_statement_facts", random_filings
        )[1]
        for rule, count in zip(("direction", "duplicate"), correction_counts)
        if count and (stmt == "CF" or stmt == "IS" and qtrs > 0)
    ]
    assert_rows_equal([row for row in trace if row.phase == "FACT"], corrections)

    usage_df = spark.read.parquet(f"{tmp_path}/rule_audit/rule_usage").select(
        "stmt", "rule", "item", "filings"
    )
    assert_rows_equal(usage_df, [(*key, count) for key, count in counts.items()])
    rules_per_report = spark.read.parquet(
        f"{tmp_path}/rule_audit/rules_per_report"
    ).collect()
    assert sum(row.rules_applied * row.filings for row in rules_per_report) == sum(
        r.phase in ("PRE", "MAIN") for r in trace
    )
