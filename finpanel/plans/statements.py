"""Jobs that standardize statements, validate them and audit the rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from finpanel.functions.dates import fiscal_period
from finpanel.operators.financials import get_annual_figures
from finpanel.operators.profiling import compute_box_plot_statistics
from finpanel.operators.selection import filter_top_entities
from finpanel.operators.sets import stack
from finpanel.plans import inputs
from finpanel.plans.registry import job
from finpanel.schemas import NET_MEASURES, OPERATING_MEASURES
from finpanel.session import run_concurrently
from finpanel.sources.bundles import save_bundle
from finpanel.sources.tables import load, load_statements
from finpanel.standardize import audit
from finpanel.standardize.statements import (
    BALANCE_SHEET,
    CASH_FLOW,
    INCOME_STATEMENT,
    KINDS,
    StatementKind,
    aggregate_cash_flow_details,
    standardize,
)
from finpanel.standardize.validation import check_identities, summarize_checks
from finpanel.storage import (
    materialize,
    materialize_together,
    resolve_run_dir,
    write_table,
)

# For each statement, the measure whose extreme values are checked for data entry errors.
RANKING_MEASURES = {"BS": "equity", "IS": "gross_profit", "CF": "cash_change"}


def _derive_items(kind: StatementKind, spark: SparkSession, data_dir: str) -> DataFrame:
    return stack(map(kind.derive_items, inputs.load_prepared_facts(spark, data_dir)))


def _build_standardized(
    kind: StatementKind, spark: SparkSession, data_dir: str
) -> DataFrame:
    return standardize(
        kind,
        inputs.load_prepared_facts(spark, data_dir),
        load(spark, data_dir, "filing_sub"),
    )


def _build_and_save_bundle(
    kind: StatementKind, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    path = f"{resolve_run_dir(spark, output_dir)}/statements/{kind.code}"
    return save_bundle(
        kind,
        inputs.load_prepared_facts(spark, data_dir),
        load(spark, data_dir, "filing_sub"),
        path,
    ).results


@job
def prepare_statement_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate facts to one dollar value per statement, duration and tag, and correct sign errors."""
    return stack(inputs.load_prepared_facts(spark, data_dir))


@job
def balance_sheet_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the fifteen balance-sheet items of each filing."""
    return _derive_items(BALANCE_SHEET, spark, data_dir).selectExpr(
        "adsh", *BALANCE_SHEET.measures
    )


@job
def income_operating_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the income items from revenues down to operating income."""
    return _derive_items(INCOME_STATEMENT, spark, data_dir).selectExpr(
        "adsh", "qtrs", *OPERATING_MEASURES
    )


@job
def income_net_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the income items from pre-tax income down to net income."""
    return _derive_items(INCOME_STATEMENT, spark, data_dir).selectExpr(
        "adsh", "qtrs", *NET_MEASURES
    )


@job
def cash_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive operating, investing and financing cash flows, the exchange-rate effect and the change in cash."""
    return _derive_items(CASH_FLOW, spark, data_dir).selectExpr(
        "adsh", "qtrs", *CASH_FLOW.measures
    )


@job
def cash_flow_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the cash-flow detail items and propagate each filing's closing cash to all of its durations."""
    return _derive_items(CASH_FLOW, spark, data_dir).selectExpr(
        "adsh", "qtrs", *CASH_FLOW.details
    )


@job
def standardize_balance_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize raw facts into balance sheets with quality grades.

    Writes the bundle ``statements/BS``.
    """
    return _build_and_save_bundle(BALANCE_SHEET, spark, data_dir, output_dir)


@job
def standardize_income_statement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize raw facts into income statements with quality grades.

    Writes the bundle ``statements/IS``; only complete year-to-date rows are exported.
    """
    return _build_and_save_bundle(INCOME_STATEMENT, spark, data_dir, output_dir)


@job
def standardize_cash_flow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize raw facts into cash-flow statements with quality grades.

    Writes the bundle ``statements/CF``.
    """
    return _build_and_save_bundle(CASH_FLOW, spark, data_dir, output_dir)


@job
def cash_flow_extended(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate cash-flow details into proceeds and payments for companies with a long history.

    Writes ``cash_flows_extended``.
    """
    aggregated_df = aggregate_cash_flow_details(
        _build_standardized(CASH_FLOW, spark, data_dir)
    )
    return write_table(
        aggregated_df, f"{resolve_run_dir(spark, output_dir)}/cash_flows_extended"
    )


@job
def validate_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pre-standardized statement against its accounting identities and classify the error."""
    return check_identities(
        load_statements(spark, data_dir), ["adsh", "report", "qtrs"]
    )


@job
def validation_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pre-standardized statements by accounting identity and error class."""
    return summarize_checks(check_identities(load_statements(spark, data_dir)))


@job
def standardization_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statements derived from raw facts by error class, to evaluate the standardization rules."""
    facts = materialize(
        stack(inputs.load_prepared_facts(spark, data_dir)).drop(
            "sign_changed", "duplicates"
        )
    )
    return summarize_checks(
        check_identities(
            {code: kind.derive_items(facts) for code, kind in KINDS.items()}
        )
    )


@job
def balance_rule_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace which rule set each balance-sheet item in each filing."""
    return audit.rule_trace(
        BALANCE_SHEET, _derive_items(BALANCE_SHEET, spark, data_dir)
    )


@job
def balance_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule set each balance-sheet item."""
    return audit.rule_usage(
        BALANCE_SHEET, _derive_items(BALANCE_SHEET, spark, data_dir)
    )


@job
def balance_rules_per_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the balance sheets by the number of correction and derivation rules applied."""
    return audit.rules_per_report(
        BALANCE_SHEET, _derive_items(BALANCE_SHEET, spark, data_dir)
    )


@job
def income_cash_rule_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace which rule set each item and which facts were corrected in each income and cash-flow statement.

    Writes ``rule_trace``, ``rule_usage`` and ``rules_per_report`` under ``rule_audit``. Dropped duplicates
    and sign corrections are logged with the phase ``FACT`` and their tag as the item.
    """
    audit_dir = f"{resolve_run_dir(spark, output_dir)}/rule_audit"
    fact_dfs = inputs.load_prepared_facts(spark, data_dir)

    def build_audit_reports(kind: StatementKind) -> dict[str, DataFrame]:
        derived = stack(map(kind.derive_items, fact_dfs))
        items, corrections = materialize_together(
            derived, audit.fact_log(kind, stack(fact_dfs))
        )
        reports = {
            "rule_trace": audit.rule_trace(kind, items).unionByName(
                corrections.drop("facts")
            ),
            "rule_usage": audit.rule_usage(kind, items).unionByName(
                audit.summarize_fact_rule_usage(corrections, items)
            ),
            "rules_per_report": audit.rules_per_report(kind, items),
        }
        return {
            name: df.selectExpr(f"'{kind.code}' AS stmt", "*")
            for name, df in reports.items()
        }

    income, cash_flow = run_concurrently(
        spark,
        [partial(build_audit_reports, kind) for kind in (INCOME_STATEMENT, CASH_FLOW)],
    )
    writes = [
        partial(write_table, income[name].union(cash_flow[name]), f"{audit_dir}/{name}")
        for name in income
    ]
    return run_concurrently(spark, writes)[0]


@job
def annual_results(
    spark: SparkSession, data_dir: str, *, ciks: Sequence[int] | None = None
) -> DataFrame:
    """Return the key figures per fiscal year for all companies, or only those in ``ciks``."""
    annual_df = get_annual_figures(load_statements(spark, data_dir))
    return annual_df if ciks is None else annual_df.filter(col("cik").isin(list(ciks)))


@job
def statement_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of equity, gross profit and cash change over all reports."""
    statements = load_statements(spark, data_dir)
    amounts = stack(
        statements[stmt].select(measure) for stmt, measure in RANKING_MEASURES.items()
    )
    return compute_box_plot_statistics(amounts, amounts.columns)


@job
def record_holder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of the top-ranked companies for each ranking measure, to help detect data errors."""
    statements = load_statements(spark, data_dir)

    def get_top_company_history(stmt: str, measure: str) -> DataFrame:
        df = statements[stmt].withColumn("fiscal_period", fiscal_period())
        return filter_top_entities(df, "cik", measure).selectExpr(
            f"'{measure}' AS measure",
            *("cik", "name", "adsh", "date", "fiscal_period", "qtrs"),
            f"{measure} AS amount",
            "is_record",
        )

    return stack(
        get_top_company_history(stmt, measure)
        for stmt, measure in RANKING_MEASURES.items()
    )
