"""Pivot as-filed statements to wide format: tags become columns, with no accounting rules applied."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, expr, lit

from finpanel.functions.dates import parse_compact_date
from finpanel.functions.sql import coalesce_sql, quoted, sum_or_zero
from finpanel.operators.facts import LINE_KEY, TAG_KEY, FilingTables, tag_lookup
from finpanel.operators.joins import broadcast_if_small
from finpanel.operators.ordered import (
    repartition_unless_skewed,
    limited_reads,
    tasks_for,
)
from finpanel.operators.sets import stack
from finpanel.session import run_concurrently, create_small_dataframe
from finpanel.storage import materialize

FILED_STATEMENTS = ("BS", "IS", "CF", "EQ")
FILER_COLUMNS = (
    "cik",
    "name",
    "sic",
    "countryba",
    "zipba",
    "countryinc",
    "former",
    "changed",
    "afs",
)
COMMON_TAG_ROW_THRESHOLD = 100_000
MAX_MISSING_TAGS = 20

# Map each output column to its synonymous source tags, in order of precedence.
_EQUITY_TAGS = (
    "StockholdersEquity",
    "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest",
)
BALANCE_TAGS = {
    "assets": ("Assets",),
    "assets_current": ("AssetsCurrent",),
    "cash_equivalents": ("CashAndCashEquivalentsAtCarryingValue", "Cash"),
    "liabilities": ("Liabilities",),
    "current_liabilities": (
        "LiabilitiesCurrent",
        "AccruedLiabilitiesCurrent",
        "AccountsPayableAndAccruedLiabilitiesCurrent",
    ),
    "equity": _EQUITY_TAGS,
    "paid_in_capital": (
        "AdditionalPaidInCapital",
        "AdditionalPaidInCapitalCommonStock",
    ),
    "retained_earnings": ("RetainedEarningsAccumulatedDeficit",),
}
INCOME_TAGS = {
    "revenues": ("Revenues",),
    "cost_of_revenue": ("CostOfRevenue",),
    "gross_profit": ("GrossProfit",),
    "operating_expenses": ("OperatingExpenses",),
    "operating_income_loss": ("OperatingIncomeLoss",),
    "net_income_loss": ("NetIncomeLoss",),
}
OVERHEAD_TAGS = {
    "sga": ("SellingGeneralAndAdministrativeExpense",),
    "administration": ("GeneralAndAdministrativeExpense",),
    "selling": ("SellingAndMarketingExpense",),
}
EQUITY_TAGS = {"equity": _EQUITY_TAGS, "net_income": ("NetIncomeLoss", "ProfitLoss")}
FLOW_TAGS = {
    "revenues": ("Revenues",),
    "cogs": ("COGS",),
    "gross_profit": ("GrossProfit",),
}

_PERIOD_KEY = ("adsh", "uom", "ddate")
_DATED_FILER_COLUMNS = (*FILER_COLUMNS, "uom", "date", "filing_date")
BALANCE_COLUMNS = (*_DATED_FILER_COLUMNS, *BALANCE_TAGS)


def standard_labels(tags: DataFrame) -> DataFrame:
    """Return a label lookup for the standard monetary tags, broadcast if small enough."""
    standard_filter = "datatype = 'monetary' AND custom = 0 AND tlabel IS NOT NULL AND contains(version, 'us-gaap')"
    return tag_lookup(tags.filter(standard_filter).select(*TAG_KEY, "tlabel"))


def join_line_labels(
    lines: DataFrame,
    labels: DataFrame,
    *,
    skewed: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Join non-parenthetical, non-negated statement lines to ``labels``, one row per line and label."""
    filtered_lines = lines.filter("inpth = 0 AND negating = 0").filter(
        col("stmt").isin(*FILED_STATEMENTS)
    )
    labelled_lines = filtered_lines.join(labels, TAG_KEY)
    columns = ["adsh", "report", "line", "stmt", "tag", "version", "tlabel"]
    return repartition_unless_skewed(
        labelled_lines.select(columns), "adsh", skewed, tasks
    ).distinct()


def join_filer_info(lines: DataFrame, filings: DataFrame) -> DataFrame:
    """Left-join filer attributes to statement lines; lines with no matching filing get nulls."""
    filer_columns = [
        *FILER_COLUMNS,
        "stprba",
        "fye",
        "form",
        "period",
        "fy",
        "fp",
        "nciks",
    ]
    return lines.join(filings.selectExpr("adsh", *filer_columns), "adsh", "left")


def get_main_registrant_facts(
    facts: DataFrame, *, skewed: bool = True, tasks: int | None = None
) -> DataFrame:
    """Return deduplicated main-registrant facts with a non-null tag and value."""
    valid_facts = facts.filter(
        "coreg IS NULL AND tag IS NOT NULL AND value IS NOT NULL"
    )
    return repartition_unless_skewed(
        valid_facts.select(*LINE_KEY, "ddate", "qtrs", "uom", "value"),
        "adsh",
        skewed,
        tasks,
    ).distinct()


def get_presented_facts(tables: FilingTables) -> DataFrame:
    """Return one row per main-registrant fact and statement that presents it, with the line count in ``lines``.

    Lines are aggregated before the join to avoid a many-to-many fan-out with the facts.
    Each table is shuffled once, by filing, except for skewed filings. The task count scales with the row count.
    """
    return stack(_iter_presented_facts_by_route(tables))


def get_presented_amounts(tables: FilingTables) -> DataFrame:
    """Return the mean ``amount``, weighted by ``lines``, per statement, filing, unit, period and tag."""
    return stack(
        _average_tag_amounts(facts, ["stmt", *_PERIOD_KEY])
        for facts in _iter_presented_facts_by_route(tables)
    )


def _iter_presented_facts_by_route(tables: FilingTables) -> Iterator[DataFrame]:
    jobs = [
        tables.routes,
        partial(standard_labels, tables.tags),
        partial(tasks_for, tables.facts, tables.lines),
    ]
    routes, labels, tasks = run_concurrently(tables.tags.sparkSession, jobs)
    for route in routes:
        lines = join_line_labels(route.lines, labels, skewed=route.skewed, tasks=tasks)
        line_counts = lines.groupBy(*LINE_KEY, "stmt").agg(count("*").alias("lines"))
        yield get_main_registrant_facts(
            route.facts, skewed=route.skewed, tasks=tasks
        ).join(line_counts, LINE_KEY)


def _average_tag_amounts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average values per key and tag, weighted by ``lines``; identical values incur no rounding error."""
    mean_sql = "IF(min(value) = max(value), min(value), sum(value * lines) / sum(lines)) AS amount"
    return facts.groupBy(*keys, "tag").agg(
        expr(mean_sql), F.sum("lines").alias("lines")
    )


def compute_tag_frequencies(
    presented_facts: DataFrame, min_rows: int = COMMON_TAG_ROW_THRESHOLD
) -> DataFrame:
    """Count rows and filings per statement and tag, and flag frequent tags as ``common``.

    A tag is common if its row count exceeds ``min_rows`` or a third of the statement's filing count.
    """
    # Also count every row under a null tag to get per-statement totals from the same aggregation.
    with limited_reads(presented_facts.sparkSession):
        counts = materialize(
            presented_facts.selectExpr(
                "stmt", "adsh", "lines", "explode(array(tag, NULL)) AS tag"
            )
            .groupBy("stmt", "tag")
            .agg(
                F.sum("lines").alias("fact_rows"),
                count_distinct("adsh").alias("filings"),
            )
        )
    # Safe to broadcast: one row for each of the four statement types.
    totals = broadcast(
        counts.filter("tag IS NULL").selectExpr("stmt", "filings AS total")
    )
    return (
        counts.filter("tag IS NOT NULL")
        .join(totals, "stmt")
        .withColumn("common", expr(f"fact_rows > {min_rows} OR 3 * fact_rows > total"))
        .drop("total")
    )


def _get_common_tag_amounts(
    amounts: DataFrame, stmt: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return one statement's common-tag amounts (partitioned by period key), its common tags and their count."""
    with limited_reads(amounts.sparkSession):
        amounts = materialize(amounts.filter(col("stmt") == stmt))
    common_tags = (
        compute_tag_frequencies(amounts).filter("common").select("tag", "fact_rows")
    )
    tag_count, tasks = run_concurrently(
        amounts.sparkSession, [common_tags.count, partial(tasks_for, amounts)]
    )
    common_amounts = amounts.join(
        broadcast_if_small(common_tags, tag_count), "tag", "left_semi"
    )
    return common_amounts.repartition(tasks, *_PERIOD_KEY), common_tags, tag_count


def _build_amount_columns(columns: Mapping[str, Sequence[str]]) -> list[Column]:
    def amount_sql(tag: str) -> str:
        return f"max(IF(tag = '{tag}', amount, NULL))"

    return [
        expr(coalesce_sql(*map(amount_sql, tags))).alias(name)
        for name, tags in columns.items()
    ]


def _flatten_tags(columns: Mapping[str, Sequence[str]]) -> list[str]:
    return [tag for tags in columns.values() for tag in tags]


def _join_filer_and_dates(wide_df: DataFrame, filings: DataFrame) -> DataFrame:
    date_columns = {
        "date": parse_compact_date("ddate"),
        "filing_date": parse_compact_date("period"),
    }
    return wide_df.join(
        filings.select("adsh", "period", *FILER_COLUMNS), "adsh"
    ).withColumns(date_columns)


def balance_sheets(amounts: DataFrame, filings: DataFrame) -> DataFrame:
    """Pivot balance sheets to wide format: the main line items, then one column per remaining common tag."""
    amounts, common_tags, _ = _get_common_tag_amounts(amounts, "BS")
    main_aliases = {
        tag: f"_main_{index}" for index, tag in enumerate(_flatten_tags(BALANCE_TAGS))
    }
    extra_tags = sorted(
        row.tag for row in common_tags.collect() if row.tag not in main_aliases
    )
    extra_aliases = _resolve_column_names(
        extra_tags,
        taken=[*BALANCE_COLUMNS, *_PERIOD_KEY, "period", "", *main_aliases.values()],
    )
    aliases = main_aliases | extra_aliases
    lookup = broadcast_if_small(
        create_small_dataframe(
            amounts.sparkSession, aliases.items(), "tag string, heading string"
        ),
        len(aliases),
    )
    wide_df = (
        amounts.join(lookup, "tag")
        .groupBy(*_PERIOD_KEY)
        .pivot("heading", list(aliases.values()))
        .max("amount")
    )
    item_exprs = (
        f"{coalesce_sql(*map(main_aliases.get, synonyms))} AS {item}"
        for item, synonyms in BALANCE_TAGS.items()
    )
    return (
        _join_filer_and_dates(wide_df, filings)
        .selectExpr(
            *_DATED_FILER_COLUMNS, *item_exprs, *map(quoted, extra_aliases.values())
        )
        .distinct()
    )


def _resolve_column_names(tags: Sequence[str], taken: Sequence[str]) -> dict[str, str]:
    """Map each tag to a unique column name, appending underscores on collision; Spark names are case-insensitive."""
    names, used_names = {}, set(taken)
    for tag in tags:
        names[tag] = tag
        while names[tag].lower() in used_names:
            names[tag] += "_"
        used_names.add(names[tag].lower())
    return names


def pivot_income_periods(
    amounts: DataFrame, filings: DataFrame, max_missing: float = MAX_MISSING_TAGS
) -> DataFrame:
    """Return one wide income row per filing, unit and period missing fewer than ``max_missing`` common tags."""
    amounts, _, common_tag_count = _get_common_tag_amounts(amounts, "IS")
    wide_df = amounts.groupBy(*_PERIOD_KEY).agg(
        (common_tag_count - count("*")).cast("int").alias("missing_tags"),
        *_build_amount_columns({**INCOME_TAGS, **OVERHEAD_TAGS}),
    )
    filer_columns = [*FILER_COLUMNS, "fye", "form", "period"]
    sga_sql = coalesce_sql("sga", sum_or_zero("administration", "selling"))
    # Force a sort-merge join: when pruned to the join key, millions of filings look small enough to broadcast.
    return (
        wide_df.filter(col("missing_tags") < max_missing)
        .join(filings.select("adsh", *filer_columns).hint("merge"), "adsh")
        .selectExpr(
            "adsh",
            *filer_columns,
            "uom",
            "ddate",
            "missing_tags",
            *INCOME_TAGS,
            f"{sga_sql} AS sga",
        )
    )


def summarize_missing_tags(
    amounts: DataFrame, filings: DataFrame, max_missing: int = MAX_MISSING_TAGS
) -> DataFrame:
    """Count wide income rows by number of missing tags; ``kept`` flags those below ``max_missing``."""
    periods = pivot_income_periods(amounts, filings, max_missing=math.inf)
    counts = periods.groupBy("missing_tags").agg(count("*").alias("wide_rows"))
    return counts.withColumn("kept", col("missing_tags") < max_missing)


def get_first_reported_amounts(periods: DataFrame) -> DataFrame:
    """Take each amount of :func:`pivot_income_periods` from the earliest filing where it is non-null."""
    sort_key = "struct(period IS NULL, period, adsh)"
    first_amounts = [
        expr(f"min_by({name}, IF({name} IS NULL, NULL, {sort_key})) AS {name}")
        for name in INCOME_TAGS
    ]
    grouped = periods.groupBy(*FILER_COLUMNS, "fye", "form", "uom", "ddate")
    return grouped.agg(count("*").alias("filings"), *first_amounts)


def build_equity_statements(amounts: DataFrame, filings: DataFrame) -> DataFrame:
    """Extract equity and net income from the statements of changes in equity."""
    equity_amounts = amounts.filter("stmt = 'EQ'").filter(
        col("tag").isin(_flatten_tags(EQUITY_TAGS))
    )
    wide_df = equity_amounts.groupBy(*_PERIOD_KEY).agg(
        *_build_amount_columns(EQUITY_TAGS)
    )
    return (
        _join_filer_and_dates(wide_df, filings)
        .selectExpr(*_DATED_FILER_COLUMNS, *EQUITY_TAGS)
        .distinct()
    )


def compute_gross_margins(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Return revenues, cost of goods sold and gross profit in millions, for durations that report all three."""
    flow_facts = facts.filter("qtrs != 0").filter(
        col("tag").isin(_flatten_tags(FLOW_TAGS))
    )
    keys = [*_PERIOD_KEY, "qtrs"]
    amounts = _average_tag_amounts(
        get_main_registrant_facts(flow_facts).withColumn("lines", lit(1)), keys
    )
    complete_periods = (
        amounts.groupBy(*keys)
        .agg(*_build_amount_columns(FLOW_TAGS))
        .dropna(subset=list(FLOW_TAGS))
    )
    filer_columns = [
        name for name in FILER_COLUMNS if name not in ("former", "changed")
    ]
    amounts_in_millions = [f"{name} / 1e6 AS {name}" for name in FLOW_TAGS]
    return (
        _join_filer_and_dates(complete_periods, filings)
        .selectExpr(
            *filer_columns, "qtrs", "uom", "date", "filing_date", *amounts_in_millions
        )
        .distinct()
    )
