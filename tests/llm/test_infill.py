"""Test that fill-in-the-middle examples match a list-slicing reference and round-trip to the original text."""

from __future__ import annotations

import hashlib
import random
import re

import duckdb
import pytest
from pyspark.sql.functions import col

from finpanel.llm import queries
from finpanel.llm.infill import Sentinels, fill_in_middle, restore_text
from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows
from tests.test_plans import explain_plan

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}


def reference_infill_example(
    doc_id,
    text,
    unit="line",
    seed=0,
    fim_percent=100,
    spm_percent=50,
    sentinels=Sentinels(),
) -> tuple:
    text, (prefix_token, suffix_token, middle_token) = text or "", sentinels
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or hash_values[2] % 100 >= fim_percent
    ):
        return doc_id, len(units), "plain", None, None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = parts = [
        "".join(segment) for segment in (units[:start], units[start:end], units[end:])
    ]
    if hash_values[3] % 100 < spm_percent:
        return (
            doc_id,
            len(units),
            "spm",
            *parts,
            suffix_token + suffix + prefix_token + prefix + middle_token + middle,
        )
    return (
        doc_id,
        len(units),
        "psm",
        *parts,
        prefix_token + prefix + suffix_token + suffix + middle_token + middle,
    )


def make_random_rows() -> list[tuple]:
    rng = random.Random(0)
    fragments = [*"\n\n\n\r <>PSM$1\\é😀\u2028\u0085", "<P", "S>", "$2", "word "]
    return [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(30))))
        for doc_id in range(1000, 1500)
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"unit": "word", "seed": 3, "fim_percent": 60, "spm_percent": 20},
        {"unit": "character", "sentinels": Sentinels("[$1]", "[\\s]", "[😀]")},
    ],
)
def test_examples_match_reference_and_round_trip(spark, options):
    rows = [*make_edge_case_rows(), *make_random_rows(), (2000, "has <M> in\nit")]
    examples = fill_in_middle(
        documents(spark, rows).selectExpr("*", "1 AS n", "2 AS form", "3 AS digest"),
        **options,
    )
    assert_rows_equal(
        examples, [reference_infill_example(*row, **options) for row in rows]
    )
    restored_text = restore_text(
        col("output"), col("form"), options.get("sentinels", Sentinels())
    )
    assert_rows_equal(
        examples.select("doc_id", restored_text),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert {"plain", "psm", "spm"} == {row.form for row in examples.collect()}
    assert not examples.where("middle = ''").isEmpty()


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_handles_many_units_and_very_long_unit(spark, unit):
    rows = [(1, "é\n" * 1_000_000), (2, "x" * 3_000_000)]
    assert_rows_equal(
        fill_in_middle(documents(spark, rows), unit),
        [reference_infill_example(*row, unit) for row in rows],
    )


@pytest.mark.parametrize(
    "marks",
    [
        ("<P>", "<P>", "<M>"),
        ("", "<S>", "<M>"),
        ("|P|", "<S>", "<M>"),
        ("ab", "bc", "d"),
    ],
)
def test_rejects_ambiguous_sentinels(spark, marks):
    with pytest.raises(ValueError, match="sentinel"):
        fill_in_middle(documents(spark, []), sentinels=Sentinels(*marks))


def test_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark, tiny_dir):
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        explain_plan(queries.infill_round_trip(spark, tiny_dir)),
    )
    assert fill_in_middle(documents(spark, [])).collect() == []


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    result = queries.infill_round_trip(spark, folder)
    expected = connection.sql(queries.INFILL_ROUND_TRIP_SQL)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())
