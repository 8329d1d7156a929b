"""Near-duplicate document detection with SimHash and a pivot distance table.

The table holds the Hamming distances from each distinct fingerprint to 33 pivots. By the triangle inequality, two
fingerprints that differ in at most d bits differ by at most d in every pivot distance, so any pair with a
larger difference is pruned. The remaining candidates are verified by exact Hamming distance.

The table also provides the blocking keys. Each pivot is the previous one with two new bits flipped, so a
differing bit changes only one of the 32 deltas between consecutive pivot distances. If the deltas are split
into r bands, a near-duplicate pair matches on at least r - d of them. Each combination of r - d bands hashes rows
into cells, and only rows in the same cell are compared. Oversized cells are split again with new pivots,
without losing any pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct
from xxhash import xxh64_intdigest

from finpanel.functions.sql import quoted
from finpanel.llm.components import EDGE_SCHEMA, assign_component_ids, spanning_forest
from finpanel.llm.groups import rebatch_by_key
from finpanel.llm.texts import TextBatch, identity, apply_text_udf
from finpanel.operators.joins import broadcast_if_small
from finpanel.storage import materialize
from finpanel.workers import to_matrix

HASH_SEED = 42
PIVOT_STEPS = 32
MAX_BROADCAST_LOSERS = 500_000
MAX_HAMMING_DISTANCE = 4
ROWS_PER_BATCH = 30_000
# Probability that two unrelated fingerprints have the same distance delta between two consecutive pivots.
_STEP_COLLISION_PROBABILITY = 3 / 8


def hash_shingles(content: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of ``shingle_words`` space-joined words.

    A shorter text yields a single shingle, and a text without words yields none.
    """
    words = content.split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Shingles are word n-grams with ASCII letters lowercased, including duplicates. A bit is set if it is set in more
    than half of their XXH64 hashes. A text shorter than ``shingle_words`` is a single shingle, and a text without
    words has fingerprint 0.
    """

    def fingerprint_text(content: bytes) -> bytes:
        hashes = hash_shingles(content, shingle_words)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batch(texts: TextBatch) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(fingerprint_text, texts.lowered())), "<i8")
        )

    return apply_text_udf(fingerprint_batch, text, "long")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Each row is clustered by its own
    text, even when ids are duplicated. A cluster whose ids are all null has a null ``component_id``.
    """
    clustered = _cluster_documents(documents, shingle_words, max_distance, cell_rows)
    return clustered.selectExpr(
        "document.doc_id", "fingerprint", "component_id.document.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the smallest id, nulls last.

    If few rows are dropped and no retained row has an exact duplicate, the texts are filtered without a shuffle.
    """
    clustered = _cluster_documents(documents, shingle_words, max_distance, cell_rows)
    decisions = clustered.groupBy(
        "document", expr("document = component_id.document AS stays")
    ).count()
    duplicates = materialize(decisions.filter("NOT stays OR count > 1").drop("count"))
    n_dropped, n_retained_with_duplicates = duplicates.selectExpr(
        "count_if(NOT stays)", "count_if(stays)"
    ).first()
    keyed_rows = documents.select(
        identity().alias("document"),
        struct(*map(quoted, documents.columns)).alias("row"),
    )
    if n_retained_with_duplicates:
        row_number = F.row_number().over(
            Window.partitionBy("document").orderBy("document")
        )
        keyed_rows = keyed_rows.withColumn("copy", row_number).filter("copy = 1")
    keys_to_drop = broadcast_if_small(
        duplicates.filter("NOT stays").select("document"),
        n_dropped,
        MAX_BROADCAST_LOSERS,
    )
    return keyed_rows.join(keys_to_drop, "document", "left_anti").select("row.*")


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return edges that connect all distinct fingerprints (``node``) within ``max_distance`` of each other.

    Each row emits at most one edge per cell. No task compares more than ``cell_rows`` fingerprints pairwise.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE or cell_rows < 8 << max_distance:
        raise ValueError(
            f"max_distance must be 0 to {MAX_HAMMING_DISTANCE}, and cell_rows at least 8 * 2**max_distance"
        )
    pending = nodes.selectExpr("node", "0L AS cell")
    n_bands = _choose_band_count(nodes.count(), max_distance)
    edge_dfs = []
    for level in count():
        distances_sql = _pivot_distances_sql(seed=level)
        assignments = pending.selectExpr("*", distances_sql).selectExpr(
            "node", f"explode({_cell_keys_sql(n_bands, max_distance)}) AS cell"
        )
        oversized_cells = materialize(
            assignments.groupBy("cell")
            .count()
            .filter(col("count") > cell_rows)
            .select("cell")
        )
        n_oversized = oversized_cells.count()
        oversized_cells = broadcast_if_small(oversized_cells, n_oversized)
        edge_dfs.append(
            _compare_within_cells(
                assignments.join(oversized_cells, "cell", "left_anti"),
                distances_sql,
                max_distance,
            )
        )
        if not n_oversized:
            return reduce(DataFrame.union, edge_dfs)
        pending = materialize(assignments.join(oversized_cells, "cell", "left_semi"))
        n_bands = max_distance + 1


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    """Assign each document to a connected component, deduplicating fingerprints before any comparison."""
    fingerprints = materialize(
        documents.select(
            identity().alias("document"),
            fingerprint("text", shingle_words).alias("node"),
        )
    )
    min_document = F.min(struct(isnull("document.doc_id").alias("unnamed"), "document"))
    nodes = materialize(fingerprints.groupBy("node").agg(min_document.alias("id")))
    components = assign_component_ids(
        nodes, find_near_duplicate_edges(nodes, max_distance, cell_rows)
    )
    return fingerprints.join(components, "node").withColumnRenamed(
        "node", "fingerprint"
    )


def _choose_band_count(n_nodes: int, max_distance: int) -> int:
    """Choose enough bands to limit collisions between unrelated rows. More bands give smaller but more numerous cells."""
    band_counts = range(max_distance + 2, max_distance + 6)
    return next(
        (
            r
            for r in band_counts
            if n_nodes
            * _STEP_COLLISION_PROBABILITY ** (PIVOT_STEPS * (1 - max_distance / r))
            < 32
        ),
        band_counts[-1],
    )


def _pivot_distances_sql(seed: int) -> str:
    """Build SQL for the Hamming distances from ``node`` to a random pivot and its successors, each two bit flips apart."""
    rng = np.random.default_rng(seed)
    bits = np.uint64(1) << rng.permutation(64).astype(np.uint64)
    flip_masks = np.bitwise_or.reduce(bits.reshape(PIVOT_STEPS, -1), axis=1)
    pivots = np.bitwise_xor.accumulate(
        np.append(rng.integers(1 << 64, dtype=np.uint64), flip_masks)
    )
    distances = (
        f"tinyint(bit_count(node ^ bigint('{pivot}')))"
        for pivot in pivots.view(np.int64)
    )
    return f"array({', '.join(distances)}) AS distances"


def _cell_keys_sql(n_bands: int, max_distance: int) -> str:
    """Build SQL for a row's cell keys within its current ``cell``, one per band combination a near duplicate may match."""
    band_signatures = [
        " + ".join(
            f"(distances[{step + 1}] - distances[{step}]) * {3**digit}L"
            for digit, step in enumerate(band)
        )
        for band in np.array_split(np.arange(PIVOT_STEPS), n_bands)
    ]
    band_combinations = enumerate(combinations(band_signatures, n_bands - max_distance))
    cell_keys = (
        f"xxhash64(cell, {i}, {', '.join(signatures)})"
        for i, signatures in band_combinations
    )
    return f"array({', '.join(cell_keys)})"


def _compare_within_cells(
    assignments: DataFrame, distances_sql: str, max_distance: int
) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell", ROWS_PER_BATCH):
            nodes = batch["node"].to_numpy()
            cells = batch["cell"].to_numpy()
            left, right = _find_near_pairs(
                nodes, cells, to_matrix(batch["distances"]), max_distance
            )
            node, root = spanning_forest(nodes[left], nodes[right])
            yield pa.record_batch({"node": node, "root": root})

    sorted_df = (
        assignments.repartition("cell")
        .selectExpr("*", distances_sql)
        .sortWithinPartitions("cell", col("distances")[0])
    )
    return sorted_df.mapInArrow(compare_partition, EDGE_SCHEMA)


def _find_near_pairs(
    nodes: np.ndarray, cells: np.ndarray, distances: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the index pairs in the same cell that are within ``max_distance``, comparing rows at increasing lags.

    Rows must be sorted by cell and then by distance to the first pivot.
    """
    pairs = [np.empty((2, 0), np.intp)]
    rows, lag = np.arange(len(nodes)), 0
    while len(rows):
        lag += 1
        rows = rows[rows + lag < len(nodes)]
        rows = rows[
            (cells[rows + lag] == cells[rows])
            & (distances[rows + lag, 0] - distances[rows, 0] <= max_distance)
        ]
        candidates = rows[
            np.abs(distances[rows + lag] - distances[rows]).max(axis=1) <= max_distance
        ]
        differing_bits = (nodes[candidates] ^ nodes[candidates + lag]).view(np.uint64)
        matches = candidates[np.bitwise_count(differing_bits) <= max_distance]
        pairs.append(np.stack([matches, matches + lag]))
    return np.concatenate(pairs, axis=1)
