"""Test packing plans against a reference best-fit implementation and packed documents against their token IDs."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from finpanel.llm.packing import pack, assign_sequences, build_sequences
from finpanel.llm.packing_plan import best_fit_decreasing, plan_sequences
from finpanel.llm.queries import BYTE_TOKENIZER
from tests.helpers import assert_rows_equal, settings
from tests.llm.corpus import (
    load_tokenizer_json,
    documents,
    reference_token_ids,
    make_edge_case_rows,
)


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    remaining = []
    for length in sorted(lengths, reverse=True):
        remaining.append(capacity)
        remaining[
            remaining.index(min(space for space in remaining if space >= length))
        ] -= length
        remaining = [space for space in remaining if space < capacity]
    return remaining


@pytest.mark.parametrize("seed", range(12))
def test_plan_uses_each_piece_once_and_is_no_worse_than_best_fit(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(
        rng.integers(1, 20), rng.integers(25, 65), 300, endpoint=True
    ).tolist()
    plan = plan_sequences(Counter(lengths), 64)
    remaining = reference_best_fit(lengths, 64)
    assert Counter(
        length for pattern, count in plan.items() for length in pattern * count
    ) == Counter(lengths)
    assert max(map(sum, plan)) <= 64
    assert sum(plan.values()) <= len(remaining)
    assert sorted(
        64 - sum(pattern)
        for pattern in best_fit_decreasing(
            np.bincount(lengths, minlength=65), 64
        ).elements()
    ) == sorted(remaining)


def test_exact_complements_pack_tighter_than_best_fit():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert plan_sequences(counts, 100) == {
        (51, 26, 23): 6 * 10**9,
        (27, 27, 23, 23): 3 * 10**9,
    }
    assert (
        len(reference_best_fit([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, 100)) == 11
    )


def test_pack_splits_only_oversized_documents_and_places_pieces_contiguously(spark):
    rows = [
        *make_edge_case_rows(200_000),
        *((doc_id, "a very common text") for doc_id in range(200, 500)),
    ]
    capacity = 128
    packed_df = pack(
        documents(spark, rows), load_tokenizer_json(BYTE_TOKENIZER), 2, capacity
    )
    pieces = packed_df.collect()

    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(BYTE_TOKENIZER, [text for _, text in rows])
    ):
        ids = np.array([*ids, 2], "<u4")
        starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
        for piece_index, (start, piece_ids) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_ids),
                    piece_ids.tobytes(),
                    zlib.crc32(piece_ids),
                )
            )
    assert_rows_equal([piece[:6] for piece in pieces], expected)

    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(sequences[piece.sequence_id]) // 4
        sequences[piece.sequence_id] += piece.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 4 * capacity
    assert len(sequences) <= len(
        reference_best_fit([piece.length for piece in pieces], capacity)
    )
    assert_rows_equal(
        build_sequences(packed_df).select("sequence_id", "ids"), sequences.items()
    )


def test_equal_length_pieces_do_not_cause_partition_skew(spark):
    pieces_df = spark.range(8000).selectExpr(
        "id AS doc_id", "0 AS piece", "0L AS start", "64L AS length", "0L AS ids_crc32"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assignments = (
            assign_sequences(pieces_df, 64)
            .selectExpr("sequence_id", "spark_partition_id()")
            .collect()
        )
    assert sorted(sequence_id for sequence_id, _ in assignments) == list(range(8000))
    assert max(Counter(partition_id for _, partition_id in assignments).values()) < 2000


def test_pack_handles_empty_input(spark):
    assert (
        pack(documents(spark, []), load_tokenizer_json(BYTE_TOKENIZER), 2).collect()
        == []
    )
