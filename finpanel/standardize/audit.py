"""Audit reports on which rule set each item, decoded from the statements' rule bitmask, and on fact corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    expr,
    lit,
    try_divide,
)

from finpanel.functions.sql import explode_structs
from finpanel.session import create_small_dataframe
from finpanel.standardize.rules import RULE_MASK_COLUMN, Rule
from finpanel.standardize.statements import StatementKind

DUPLICATE = Rule(
    "duplicate",
    "FACT",
    "Drops the further values of a tag that is shown more than once.",
)
SIGN_CORRECTION = Rule(
    "direction",
    "FACT",
    "Gives a cost, an inflow or an outflow the sign that its tag implies.",
)
# Maps each fact preparation rule to a SQL expression for the number of facts it affected.
FACT_RULES = {DUPLICATE: "duplicates", SIGN_CORRECTION: "bigint(sign_changed)"}


def fact_log(kind: StatementKind, facts: DataFrame) -> DataFrame:
    """Return one row per prepared fact and applied rule.

    ``item`` is the fact's tag, and ``facts`` is the number of facts that the rule corrected or dropped.
    """
    explode_expr = explode_structs(
        f"'{rule.name}' AS rule, tag AS item, '{rule.phase}' AS phase, {count_expr} AS facts"
        for rule, count_expr in FACT_RULES.items()
    )
    return (
        facts.filter(kind.recipe.scope)
        .selectExpr(*kind.keys, explode_expr)
        .filter("facts > 0")
    )


def summarize_fact_rule_usage(log_df: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate a :func:`fact_log` like :func:`rule_usage`, with shares relative to the statements in ``items``."""
    descriptions = create_map(
        *(lit(text) for rule in FACT_RULES for text in (rule.name, rule.description))
    )
    usage = log_df.groupBy("rule", "item", "phase").agg(count("*").alias("filings"))
    share = try_divide("filings", items.select(count("*")).scalar())
    return usage.withColumns({"share": share, "description": descriptions[col("rule")]})


def build_rule_catalog(spark: SparkSession, kind: StatementKind) -> DataFrame:
    """Build a lookup table of every possible rule and item pair with its ``bit``; at most one row per mask bit."""
    rows = [
        (bit, rule.name, item, rule.phase, rule.description)
        for bit, (rule, item) in enumerate(kind.recipe.effects)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "bit int, rule string, item string, phase string, description string",
    )


def rule_trace(kind: StatementKind, items: DataFrame) -> DataFrame:
    """Return one row per statement, applied rule and item set by that rule."""
    applied_bits = items.selectExpr(
        *kind.keys,
        RULE_MASK_COLUMN,
        f"explode(sequence(0, {len(kind.recipe.effects) - 1})) AS bit",
    ).filter(f"bit_get({RULE_MASK_COLUMN}, bit) = 1")
    catalog = broadcast(build_rule_catalog(items.sparkSession, kind))
    return applied_bits.join(catalog, "bit").select(*kind.keys, "rule", "item", "phase")


def rule_usage(kind: StatementKind, items: DataFrame) -> DataFrame:
    """Return the number and share of statements in which each rule set each item."""
    mask_counts = items.groupBy(RULE_MASK_COLUMN).agg(count("*").alias("statements"))
    bits = mask_counts.selectExpr(
        "*", f"explode(sequence(0, {len(kind.recipe.effects) - 1})) AS bit"
    )
    usage = bits.groupBy("bit").agg(
        expr(f"sum(statements * bit_get({RULE_MASK_COLUMN}, bit)) AS filings"),
        F.sum("statements").alias("total"),
    )
    return (
        usage.filter("filings > 0")
        .join(broadcast(build_rule_catalog(items.sparkSession, kind)), "bit")
        .selectExpr(
            "rule",
            "item",
            "phase",
            "filings",
            "filings / total AS share",
            "description",
        )
    )


def rules_per_report(kind: StatementKind, items: DataFrame) -> DataFrame:
    """Count statements by the number of correction or derivation rules applied, excluding defaults."""
    effects = enumerate(kind.recipe.effects)
    non_default_mask = sum(
        1 << bit for bit, (rule, _) in effects if rule.phase != "POST"
    )
    rules_applied = expr(
        f"bit_count({RULE_MASK_COLUMN} & {non_default_mask}L) AS rules_applied"
    )
    return items.groupBy(rules_applied).agg(count("*").alias("filings"))
