"""A small DSL for defining standardization rules.

A :class:`StatementRecipe` pivots facts into columns in one aggregation (``readings``), falls back to
``sources`` for items whose primary tag is missing, and then applies ``steps``, one projection each.
A bitmask records which rule changed which item; Spark prunes that column from plans that do not use it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.functions.sql import coalesce_sql, sum_or_null

RULE_MASK_COLUMN = "fired"
_MASK_BITS = 63


class Rule(NamedTuple):
    """A named standardization rule. ``PRE`` rules correct values, ``MAIN`` rules derive them, ``POST`` rules finalize them."""

    name: str
    phase: str
    description: str


class ConditionalUpdate(NamedTuple):
    """An update that sets ``item`` to ``value`` where ``condition`` is true; both are SQL expressions."""

    rule: Rule
    item: str
    condition: str
    value: str


class ItemSource(NamedTuple):
    """A fallback aggregate expression for an item, logged under ``rule`` if used and ``condition`` is true."""

    rule: Rule
    reading: str
    condition: str = "true"


Step = Sequence[ConditionalUpdate]

RENAME = Rule(
    "rename", "MAIN", "Takes the item from tags that mean the same under another name."
)
SUM = Rule(
    "sum", "MAIN", "Adds up the reported parts of a total that is not reported itself."
)
PART = Rule(
    "part",
    "MAIN",
    "Takes the only reported part of a total that is not reported itself.",
)
FALLBACK = Rule(
    "fallback", "MAIN", "Falls back on a narrower or broader figure than the item."
)
IDENTITY = Rule(
    "identity", "MAIN", "Derives the only missing term of an accounting identity."
)
ZERO = Rule("zero", "POST", "Sets an item that is still missing to zero.")


def tag(*names: str) -> str:
    """Return a SQL aggregate for the first non-null value among the given tags."""
    return coalesce_sql(*(f"max(IF(tag = '{name}', value, NULL))" for name in names))


def tag_sum(*names: str) -> str:
    """Return a SQL aggregate that sums the given tags, ignoring missing ones."""
    return f"sum(IF(tag IN ({', '.join(map(repr, names))}), value, NULL))"


def tag_prefix_sum(prefix: str) -> str:
    """Return a SQL aggregate that sums the tags starting with ``prefix``."""
    return f"sum(IF(startswith(tag, '{prefix}'), value, NULL))"


def map_items_to_tags(*items: str) -> dict[str, str]:
    """Map each item to the aggregate for its PascalCase tag, e.g. ``assets_current`` to ``AssetsCurrent``."""
    return {item: tag(item.title().replace("_", "")) for item in items}


def count_tags_used(expr: str) -> str:
    """Return a SQL aggregate that counts the tags contributing to ``expr`` by replacing each value with 1."""
    return expr.replace(", value, NULL)", ", 1D, NULL)")


def parts(sum_expr: str) -> list[ItemSource]:
    """Return the sources for a sum of components, logged as ``SUM`` if several tags contribute, else ``PART``."""
    return [
        ItemSource(SUM, sum_expr, f"{count_tags_used(sum_expr)} > 1"),
        ItemSource(PART, sum_expr),
    ]


def fill(rule: Rule, **values: str) -> Step:
    """Build a step that fills null items from the given expressions where those are non-null."""
    return [
        ConditionalUpdate(
            rule, item, f"{item} IS NULL AND ({value}) IS NOT NULL", value
        )
        for item, value in values.items()
    ]


def fill_with_sum(item: str, *components: str) -> Step:
    """Build a step that fills a null item with the sum of its non-null components."""
    return fill(SUM, **{item: sum_or_null(*components)})


def overwrite_where(rule: Rule, condition: str, **values: str) -> Step:
    """Build a step that overwrites items where ``condition`` is true."""
    return [
        ConditionalUpdate(rule, item, condition, value)
        for item, value in values.items()
    ]


def complete_identity(total: str, first: str, second: str) -> Step:
    """Build a step that solves ``total = first + second`` when exactly one term is null."""
    terms = {
        total: f"{first} + {second}",
        first: f"{total} - {second}",
        second: f"{total} - {first}",
    }
    return fill(IDENTITY, **terms)


@dataclass(frozen=True)
class StatementRecipe:
    """Rules for deriving one statement type from the facts matching the SQL predicate ``scope``.

    Each item's ``sources`` are in priority order. All updates in a step are evaluated against the same input row.
    """

    scope: str
    readings: Mapping[str, str]
    steps: Sequence[Step]
    sources: Mapping[str, Sequence[ItemSource]] = field(default_factory=dict)

    @cached_property
    def effects(self) -> list[tuple[Rule, str]]:
        """The distinct ``(rule, item)`` pairs; each pair's index is its position in the bitmask."""
        source_pairs = [
            (source.rule, item)
            for item, sources in self.sources.items()
            for source in sources
        ]
        pairs = list(
            dict.fromkeys(
                [*source_pairs, *(update[:2] for step in self.steps for update in step)]
            )
        )
        if len(pairs) > _MASK_BITS:
            raise ValueError(
                f"A recipe can log at most {_MASK_BITS} pairs of rule and item"
            )
        return pairs

    def apply(self, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pivot facts to one row per key and apply all steps, recording applied rules in the ``fired`` bitmask."""
        agg_exprs = (
            F.expr(f"{sql} AS {name}")
            for name, sql in self._supplied_readings().items()
        )
        df = facts.filter(self.scope).groupBy(*keys).agg(*agg_exprs)
        for step in self.steps:
            updates = {RULE_MASK_COLUMN: RULE_MASK_COLUMN}
            for rule, item, condition, value in step:
                updates[item] = f"IF({condition}, {value}, {updates.get(item, item)})"
                updates[
                    RULE_MASK_COLUMN
                ] += f" | IF({condition}, {self._bit(rule, item)}, 0L)"
            df = df.withColumns({name: F.expr(sql) for name, sql in updates.items()})
        return df

    def _supplied_readings(self) -> dict[str, str]:
        agg_exprs = {**self.readings, RULE_MASK_COLUMN: "0L"}
        for item, sources in self.sources.items():
            primary_expr = self.readings[item]
            when_clauses = " ".join(
                f"WHEN ({expr}) IS NOT NULL AND {condition} THEN {self._bit(rule, item)}"
                for rule, expr, condition in sources
            )
            agg_exprs[item] = coalesce_sql(
                primary_expr, *dict.fromkeys(source.reading for source in sources)
            )
            agg_exprs[
                RULE_MASK_COLUMN
            ] += f" | CASE WHEN {primary_expr} IS NOT NULL THEN 0L {when_clauses} ELSE 0L END"
        return agg_exprs

    def _bit(self, rule: Rule, item: str) -> str:
        return f"{1 << self.effects.index((rule, item))}L"
