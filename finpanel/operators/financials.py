"""Merge balance sheets, income statements and cash flows into one quarterly table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, col, count, expr, lag, year

from finpanel.functions.companies import industry_group
from finpanel.functions.dates import quarter_label
from finpanel.operators.calendars import forward_fill
from finpanel.operators.joins import join_null_safe
from finpanel.operators.ordered import (
    by_group_size,
    repartition_unless_skewed,
    has_hot_group,
    with_lookback_window,
)
from finpanel.operators.selection import deduplicate_by_precedence
from finpanel.operators.sets import stack
from finpanel.period import Period
from finpanel.schemas import (
    BALANCE_MEASURES,
    CASH_FLOW_MEASURES,
    INCOME_MEASURES,
    MEASURES,
)

# Join keys for the three statements; the label columns are nullable and use null-safe equality.
_FILING_KEY = ("cik", "adsh", "date", "filed", "ddate")
_LABEL_COLUMNS = ("name", "fy", "fp")
_FILING_ORDER = ("date", "filed", "adsh", "name", "fp", "ddate")

ANNUAL_FIGURES = {
    "IS": ("revenues", "gross_profit", "operating_income", "net_income"),
    "BS": ("assets", "equity"),
    "CF": ("operating_total", "financing_total", "investing_total"),
}


def year_to_date_to_quarters(
    statements: DataFrame, measures: Sequence[str], *, skewed: bool | None = None
) -> DataFrame:
    """Convert year-to-date measures to quarterly by subtracting the company's previous report in the fiscal year.

    An amount is left unchanged if there is no previous value or the fiscal year is null.
    """

    def build_quarterly_columns(window: WindowSpec) -> dict[str, Column]:
        def previous_value(name: str) -> Column:
            return lag(expr(f"IF(fy IS NULL, 0D, coalesce({name}, 0D))"), 1, 0.0).over(
                window
            )

        return {name: col(name) - previous_value(name) for name in measures}

    order_by = [*_FILING_ORDER, *measures]
    return with_lookback_window(
        statements,
        ["cik", "fy"],
        order_by,
        build_quarterly_columns,
        reach=1,
        skewed=skewed,
    )


def estimate_merged_rows_per_filing(statements: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``merged_rows``, an upper bound on the join size per ``(cik, adsh)``, from the key columns alone."""
    filing_keys = stack(
        df.selectExpr("cik", "adsh", f"'{stmt}' AS stmt")
        for stmt, df in statements.items()
    )
    product_sql = " * ".join(
        f"greatest(count_if(stmt = '{stmt}'), 1D)" for stmt in statements
    )
    return filing_keys.groupBy("cik", "adsh").agg(
        expr(product_sql).alias("merged_rows")
    )


def merge_statements(
    statements: Mapping[str, DataFrame],
    filings: DataFrame,
    *,
    quarterly_cash_flows: bool = False,
    skewed: bool | None = None,
) -> DataFrame:
    """Join the ``BS``, ``IS`` and ``CF`` statements of each filing and add filer status and industry group.

    Income is converted to quarterly amounts. Cash flows stay year-to-date unless ``quarterly_cash_flows`` is set.
    Unless a company is too large for one task, each table is shuffled once, by company.
    """
    if skewed is None:
        is_skewed = partial(
            has_hot_group,
            estimate_merged_rows_per_filing(statements),
            ["cik"],
            "sum(merged_rows)",
        )
        build_plan = partial(
            merge_statements,
            statements,
            filings,
            quarterly_cash_flows=quarterly_cash_flows,
        )
        return by_group_size(filings.sparkSession, is_skewed, build_plan)
    date_range = Period.of(filings.sparkSession).whole_years

    def prepare_statement(
        df: DataFrame, columns: Sequence[str], quarterly: bool
    ) -> DataFrame:
        filtered_df = df.filter(col("date").between(*date_range)).selectExpr(
            *_FILING_KEY, *_LABEL_COLUMNS, *columns
        )
        filtered_df = repartition_unless_skewed(filtered_df, "cik", skewed)
        if quarterly:
            return year_to_date_to_quarters(
                filtered_df.distinct(), columns, skewed=skewed
            )
        # A few duplicates can fan out in the joins and be dropped later; skewed input must be deduplicated first.
        return filtered_df.distinct() if skewed else filtered_df

    enriched_balance = statements["BS"].join(
        filings.select("adsh", "afs", "sic"), "adsh", "left"
    )
    balance = prepare_statement(
        enriched_balance, [*BALANCE_MEASURES, "afs", "sic"], quarterly=False
    )
    income = prepare_statement(statements["IS"], INCOME_MEASURES, quarterly=True)
    cash_flows = prepare_statement(
        statements["CF"], CASH_FLOW_MEASURES, quarterly_cash_flows
    )

    merged = join_null_safe(balance, income, _FILING_KEY, nullable=_LABEL_COLUMNS)
    merged = join_null_safe(merged, cash_flows, _FILING_KEY, nullable=_LABEL_COLUMNS)
    derived_columns = {
        "quarter": quarter_label("date"),
        "year": year("date"),
        "sic_2d": industry_group(),
    }
    return (
        merged.withColumns(derived_columns)
        .selectExpr(
            "cik", "name", "date", "quarter", "year", *MEASURES, "afs", "sic_2d"
        )
        .distinct()
    )


def get_annual_figures(statements: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per company and fiscal year, using the lowest ``report`` number of the latest annual filing."""

    def select_figures(stmt: str, condition: str, *columns: str) -> DataFrame:
        filtered_df = statements[stmt].filter(condition)
        return filtered_df.selectExpr(
            "cik", "adsh", "-report AS earliness", *columns, *ANNUAL_FIGURES[stmt]
        )

    full_year_filter = "fp = 'FY' AND qtrs = 4"
    income = select_figures(
        "IS", f"{full_year_filter} AND fy IS NOT NULL", "fy", "filed", "date", "name"
    )
    annual_df = deduplicate_by_precedence(
        income, ["cik", "fy"], ["filed", "adsh", "earliness"]
    )
    for statement_df in (
        select_figures("BS", "true"),
        select_figures("CF", full_year_filter),
    ):
        annual_df = annual_df.join(
            deduplicate_by_precedence(statement_df, ["cik", "adsh"], ["earliness"]),
            ["cik", "adsh"],
            "left",
        )
    return annual_df.select(
        "cik", "fy", "name", "adsh", "date", *chain(*ANNUAL_FIGURES.values())
    )


def compute_market_means(financials: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Average each measure across all companies per report date, forward-filling nulls."""
    means = [avg(name).alias(name) for name in measures]
    means_by_date = financials.groupBy("date").agg(
        count("*").alias("row_count"), *means
    )
    return forward_fill(means_by_date, "date", measures)
