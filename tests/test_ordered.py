"""Test row numbering, window functions and calendar operators against plain Python results."""

from __future__ import annotations

import random
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql.functions import collect_list, lag

from finpanel.operators.calendars import densify, forward_fill
from finpanel.operators.ordered import (
    number_rows,
    with_lookback_window,
    with_bounded_window,
)
from finpanel.operators.selection import (
    deduplicate_by_precedence,
    get_ordered_slices,
    filter_top_entities,
)
from finpanel.operators.sets import stack
from finpanel.session import create_small_dataframe
from tests.helpers import assert_rows_equal, settings


def nulls_first(row):
    return [(value is not None, value) for value in row]


@pytest.fixture
def lopsided(spark):
    """Yield a skewed ``(key, value)`` DataFrame and its sorted groups, with a null key, null values and duplicates."""
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 1, 1, 2, 3]), rng.choice([None, *range(20)]))
        for _ in range(200)
    ]
    rows += [(1, 7)] * 100
    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=nulls_first), lambda row: row[0])
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield create_small_dataframe(spark, rows, "key int, value int"), groups


def test_rows_are_numbered_within_their_group(lopsided, either_route):
    df, groups = lopsided
    expected = [
        (*row, i + 1, len(group)) for group in groups for i, row in enumerate(group)
    ]
    assert_rows_equal(
        number_rows(df, ["key"], ["value"], "position", size="size"), expected
    )


def test_lookback_window_does_not_cross_groups(lopsided, either_route):
    df, groups = lopsided
    lagged_df = with_lookback_window(
        df, ["key"], ["value"], lambda w: {"lag": lag("value", 4).over(w)}, reach=4
    )
    expected = [
        (*row, group[i - 4][1] if i >= 4 else None)
        for group in groups
        for i, row in enumerate(group)
    ]
    assert_rows_equal(lagged_df, expected)


def test_bounded_window_spans_block_boundaries(spark, either_route):
    df = create_small_dataframe(
        spark, [(key, n) for key in "ab" for n in range(1, 24)], "key string, n int"
    )

    def build_window_columns(window):
        return {"around": collect_list("n").over(window.rowsBetween(-2, 5))}

    expected = [
        (key, n, list(range(max(n - 2, 1), min(n + 5, 23) + 1)))
        for key, n in df.collect()
    ]
    assert_rows_equal(
        with_bounded_window(df, ["key"], "n", build_window_columns, before=2, after=5),
        expected,
    )


def test_forward_fill_leaves_leading_nulls(spark):
    series_df = create_small_dataframe(
        spark, enumerate([None, 1, None, 3]), "day int, value int"
    )
    assert_rows_equal(
        forward_fill(series_df, "day", ["value"]), enumerate([None, 1, 1, 3])
    )


def test_densify_covers_date_range_even_for_keys_without_records_in_range(spark):
    days = [date(2020, 1, day) for day in range(1, 10)]
    records = [
        ("in", days[3], None),
        ("in", days[0], 1),
        ("in", days[4], 2),
        ("late", days[8], 3),
    ]
    series_df = create_small_dataframe(
        spark, records, "key string, day date, value int"
    )
    expected = [
        ("in", days[2], None, False),
        ("in", days[3], None, True),
        ("in", days[4], 2, True),
    ]
    expected += [("late", day, None, False) for day in days[2:5]]
    assert_rows_equal(
        densify(series_df, ["key"], "day", ["value"], "day", (days[2], days[4])),
        expected,
    )


def test_deduplication_keeps_entire_highest_precedence_row(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1, 9), ("a", 2, None), ("a", None, 5)],
        "key string, rank int, value int",
    )
    assert_rows_equal(
        deduplicate_by_precedence(df, ["key"], ["rank"]), [("a", 2, None)]
    )


def test_filter_top_entities_keeps_ties(spark):
    df = create_small_dataframe(
        spark, [(1, 5), (1, None), (2, 5), (3, 4)], "cik int, value int"
    )
    assert_rows_equal(
        filter_top_entities(df, "cik", "value"),
        [(1, 5, True), (1, None, False), (2, 5, True)],
    )


def test_ordered_slices_overlap_on_small_table(spark):
    df = create_small_dataframe(spark, [(7,), (7,), (9,)], "value int")
    expected = [
        ("head", 0, 7),
        ("head", 1, 7),
        ("tail", 1, 7),
        ("tail", 2, 9),
        ("range", 2, 9),
    ]
    assert_rows_equal(
        get_ordered_slices(df, ["value"], ends=2, offset=2, length=5), expected
    )


def test_stack_aligns_columns_by_name(spark):
    dfs = [
        create_small_dataframe(spark, [(1, 2)], "a int, b int"),
        create_small_dataframe(spark, [(3, 4)], "c int, a int"),
    ]
    assert_rows_equal(stack(dfs), [(1, 2, None), (4, None, 3)])
