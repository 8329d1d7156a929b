"""Helpers that build SQL expression strings for rules and projections spanning dozens of columns."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def coalesce_sql(*terms: str) -> str:
    """Build an expression for the first non-null term."""
    return f"coalesce({', '.join(terms)})"


def sum_or_zero(*terms: str) -> str:
    """Build an expression that sums the non-null terms, or yields 0 if all are null."""
    return "(" + " + ".join(f"coalesce({term}, 0D)" for term in terms) + ")"


def sum_or_null(*terms: str) -> str:
    """Build an expression that sums the non-null terms, or yields null if all are null."""
    return f"IF({coalesce_sql(*terms)} IS NULL, NULL, {sum_or_zero(*terms)})"


def all_not_null(*terms: str) -> str:
    """Build a predicate that is true when every term is non-null."""
    return "(" + " AND ".join(f"{term} IS NOT NULL" for term in terms) + ")"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Build a division that yields 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def explode_structs(field_lists: Iterable[str]) -> str:
    """Build a generator expression that explodes a row into one row per list of named fields."""
    return f"inline(array({', '.join(f'struct({fields})' for fields in field_lists)}))"
