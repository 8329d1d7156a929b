"""Test SimHash groups and connected components against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from finpanel.llm.components import find_component_roots, assign_component_ids
from finpanel.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from finpanel.session import create_small_dataframe
from tests.helpers import assert_rows_equal, settings
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    reference_component_ids,
)
from tests.test_plans import NO_BROADCAST_CONF, explain_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def corpus():
    words = prose(99, 700).split()
    near_duplicates = [
        " ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(0, 700, 10)
    ]
    rows = [
        *make_edge_case_rows(long_words=200_000),
        *enumerate([*near_duplicates, *[prose(3)] * 50, prose(4).upper()], 1000),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    return (
        rows,
        fingerprints,
        reference_component_ids([doc_id for doc_id, _ in rows], edges),
    )


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    rows, fingerprints, components = corpus
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicates(documents(spark, rows)).collect()
    ]
    assert_rows_equal(
        actual, zip([doc_id for doc_id, _ in rows], fingerprints, components)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark, corpus):
    rows, _, components = corpus
    df = documents(spark, rows)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        {row for row, component in zip(rows, components) if row[0] == component},
    )


@pytest.mark.parametrize(("broadcast_losers", "shuffles"), [(100, False), (1, True)])
def test_deduplication_avoids_shuffling_text_when_few_rows_are_dropped(
    spark, monkeypatch, broadcast_losers, shuffles
):
    monkeypatch.setattr("finpanel.llm.simhash.MAX_BROADCAST_LOSERS", broadcast_losers)
    rows = [
        (1, prose(1)),
        (None, prose(2)),
        (3, prose(1)),
        (3, prose(1)),
        (None, prose(1)),
    ]
    with settings(spark, NO_BROADCAST_CONF):
        deduped_df = drop_near_duplicates(documents(spark, rows))
        assert ("hashpartitioning" in explain_plan(deduped_df)) == shuffles
    assert_rows_equal(deduped_df.select("doc_id", "text"), rows[:2])


def test_find_near_duplicates_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("max_distance", [2, 3])
def test_splitting_oversized_buckets_preserves_components(spark, max_distance):
    rng = np.random.default_rng(max_distance)
    variable_bits = np.uint64(1) << rng.choice(64, 26, replace=False).astype(np.uint64)
    flip_masks = np.bitwise_or.reduce(
        np.where(rng.random((1500, 26)) < 0.2, variable_bits, np.uint64(0)), axis=1
    )
    fingerprints = np.unique(flip_masks ^ rng.integers(1 << 64, dtype=np.uint64))
    edges = np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    )
    nodes = fingerprints.view(np.int64).tolist()
    expected = reference_component_ids(nodes, edges.tolist())
    assert 100 < len(set(expected)) < len(nodes) - 100

    df = create_small_dataframe(spark, zip(nodes, nodes), "node long, id long")
    assert_rows_equal(
        assign_component_ids(
            df, find_near_duplicate_edges(df, max_distance, cell_rows=64)
        ),
        zip(nodes, expected),
    )


def test_finds_components_of_long_chains_and_large_star_across_partitions(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path[:29], path[1:30]),
        *zip(path[30:], path[31:]),
        *((leaf, 100) for leaf in range(101, 2000)),
    ]
    edges.append((100, path[0]))
    expected = reference_component_ids(range(2000), edges)
    with settings(spark, NO_COALESCE_CONF):
        roots_df = find_component_roots(
            create_small_dataframe(spark, edges, "node long, root long")
        )
    assert_rows_equal(
        roots_df, [(node, root) for node, root in enumerate(expected) if node != root]
    )


def test_rejects_too_small_cell_rows(spark):
    with pytest.raises(ValueError, match="cell_rows"):
        find_near_duplicate_edges(spark.range(1).toDF("node"), 2, cell_rows=4)
