"""Near-duplicate detection for embeddings using an inverted file index with product quantisation (IVF-PQ).

Identical vectors are deduplicated into one weighted node. Each node is stored in one inverted list and probes its
nearest few lists as a query. Within a list, asymmetric (lookup-table) distances prune most pairs; the bound includes
each code's quantisation error, so pruning loses no matches. Candidates are then verified by exact cosine similarity.

Neighbouring lists form a region, and a vector is shuffled to a region once, however many of its lists it probes.
Skewed regions are split into tiles of bounded size and cost. A tile emits link counts and a spanning forest rather
than the matching pairs.

A large cluster of near duplicates would still take quadratic time. Its core, the nodes so close to its centre that
they must all match, is therefore only counted, and is stored in its own part of each list for other nodes to search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    collect_set,
    count,
    expr,
    first,
    monotonically_increasing_id,
    struct,
)

from finpanel.llm.components import assign_component_ids, spanning_forest
from finpanel.llm.fitting import bounded_sample
from finpanel.llm.product_codes import SUBSPACE_WIDTH, IvfPqIndex, fit_index
from finpanel.llm.texts import (
    lengths_to_offsets,
    broadcast_with_worker_cache,
    offsets_to_segment_ids,
)
from finpanel.operators.joins import broadcast_if_small, join_aggregated
from finpanel.storage import materialize
from finpanel.workers import to_matrix, to_arrow_list_array

_VALID_EMBEDDING_SQL = """
    label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_MATCH_SCHEMA = "node long, links long, root long"
_ROWS_PER_STEP = 512
_VALUES_PER_STEP = 1 << 19
# Approximate limits per tile: vector values on each side (stored and query), and pairs compared.
_TILE_VALUES = 1 << 22
_TILE_PAIRS = 1 << 27
# Fraction of a tile's rows that a region stores, leaving room for queries from other regions.
_REGION_SHARE = 0.25
# Distances in the index are single precision.
_ROUNDING_TOLERANCE = 2e-3


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    sample_rows: int = 16_384,
    list_rows: int = 128,
    tile_rows: int = 65_536,
) -> DataFrame:
    """Link same-``label`` vectors with cosine similarity of at least ``threshold``, and find connected components.

    Returns, for every row, ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    smallest id in its component) and ``kept`` (whether that id is its own). A row has no links if its label is null,
    or its vector is null, empty, zero or has a null or non-finite element; vectors of different lengths are not
    compared. Duplicate rows link to each other, and a row with a null id is never kept.

    The index is trained on at most ``sample_rows`` vectors and then populated with all of them. It targets
    ``list_rows`` vectors per inverted list for the largest label, which needs a sample of eight times the square root
    of the number of lists. It probes enough lists to reach ``recall`` for pairs exactly at the threshold; closer
    pairs are missed less often. A task holds at most about ``tile_rows`` stored vectors and as many queries, fewer
    for high-dimensional vectors; this setting does not affect the result.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    # Two differently seeded hashes give each vector a 128-bit fingerprint.
    vector_key = "struct(label, size(embedding) AS width, xxhash64(1, embedding) AS high, xxhash64(2, embedding) AS low)"
    keyed_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        f"if({_VALID_EMBEDDING_SQL}, {vector_key}, NULL) AS vector",
    )
    valid_df = keyed_df.filter("vector IS NOT NULL")
    nodes = materialize(
        valid_df.groupBy("vector")
        .agg(
            F.min("vec_id").alias("id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    results = keyed_df.filter("vector IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    if index := _fit_and_broadcast_index(
        nodes, threshold, recall, sample_rows, list_rows
    ):
        indexed = _add_index_columns(nodes, index, threshold)
        tile_matches = materialize(
            _search(_assign_tiles(indexed, list_rows, tile_rows), index, threshold)
        )
        matches = tile_matches.union(materialize(_match_within_cores(indexed)))
        degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
        forest = matches.filter("root IS NOT NULL").select("node", "root")
        components = assign_component_ids(
            nodes.drop("embedding").join(degrees, "node", "left"), forest
        )
        linked = valid_df.select("vec_id", "vector").join(components, "vector")
        results = results.union(
            linked.selectExpr(
                "vec_id", "copies - 1 + coalesce(links, 0)", "component_id"
            )
        )
    return results.withColumn("kept", expr("coalesce(vec_id = component_id, false)"))


def _fit_and_broadcast_index(
    nodes: DataFrame, threshold: float, recall: float, sample_rows: int, list_rows: int
) -> Callable[[], IvfPqIndex] | None:
    """Fit and broadcast an index sized for the largest (label, width) group, or return None if there are no nodes.

    Vectors of other lengths are truncated or zero-padded to fit, which never increases a distance.
    """
    largest_group = (
        nodes.groupBy("vector.label", "vector.width")
        .count()
        .agg(F.max(struct("count", "width")))
        .first()[0]
    )
    if largest_group is None:
        return None
    group_size, width = largest_group
    width = 2 * SUBSPACE_WIDTH * math.ceil(width / (2 * SUBSPACE_WIDTH))
    sample = (
        bounded_sample(nodes, ["vector"], sample_rows)
        .select("embedding")
        .toArrow()["embedding"]
    )
    index = fit_index(
        _normalize_to_width(sample.combine_chunks(), width, np.float32),
        math.ceil(group_size / list_rows),
        threshold,
        recall,
    )
    return broadcast_with_worker_cache(nodes.sparkSession, IvfPqIndex, *index)


def _normalize_to_width(vectors: pa.ListArray, width: int, kind: type) -> np.ndarray:
    """L2-normalise the vectors without overflow, then truncate or zero-pad them to ``width`` dimensions."""
    offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
    values = vectors.flatten().to_numpy().astype(np.float64)
    row = offsets_to_segment_ids(offsets)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[row]
    values /= np.sqrt(np.add.reduceat(values * values, offsets[:-1]))[row]
    column = np.arange(len(values)) - offsets[row]
    points = np.zeros((len(vectors), width), kind)
    points[row[column < width], column[column < width]] = values[column < width]
    return points


def _add_index_columns(
    nodes: DataFrame, index: Callable[[], IvfPqIndex], threshold: float
) -> DataFrame:
    """Add each node's probed ``lists`` (home list first), PQ ``codes``, quantisation ``error`` and ``core`` id."""

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_STEP):
                points_f64 = _normalize_to_width(
                    batch.slice(start, _ROWS_PER_STEP), index().width, np.float64
                )
                points = points_f64.astype(np.float32)
                lists = index().nearest_lists(points)
                codes, error = index().encode(points, lists[:, 0])
                columns = {
                    "lists": to_arrow_list_array(lists.astype(np.int32)),
                    "codes": [*map(bytes, codes)],
                    "error": error,
                }
                yield pa.record_batch(
                    {**columns, "core": index().cores(points_f64, threshold)}
                ).to_struct_array()

    entry = arrow_udf(
        encode_batches, "lists array<int>, codes binary, error float, core long"
    )("embedding")
    encoded = nodes.select(
        "vector.label",
        "vector.width",
        "node",
        "copies",
        "embedding",
        entry.alias("entry"),
    )
    return materialize(encoded.select("*", "entry.*").drop("entry"))


def _match_within_cores(indexed: DataFrame) -> DataFrame:
    """Derive the matches within each core from its size and smallest node id, without comparing pairs."""
    key = ["label", "width", "core"]
    members = indexed.filter("core > 0").select(*key, "node", "copies")
    cores = members.groupBy(*key).agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return join_aggregated(members, cores, key).selectExpr(
        "node", "size - copies AS links", "nullif(root, node) AS root"
    )


def _visits(indexed: DataFrame, list_rows: int, tile_rows: int) -> DataFrame:
    """Return one row per node, probed region and ``part``: a core in that region, or 0 for its non-core nodes.

    ``asked`` holds the lists that the node probes in that part, and ``is_stored`` whether the node is stored there.
    """
    key = ["label", "width", "region"]
    assigned = indexed.selectExpr(
        "*",
        "lists[0] AS home",
        f"least({tile_rows}, ceil({_TILE_VALUES} / width)) AS capacity",
        f"ceil({_REGION_SHARE}D * capacity / {list_rows}) AS span",
    )
    core_nodes = assigned.filter("core > 0").selectExpr(
        "*", "home DIV span AS region", "core AS part"
    )
    parts = core_nodes.groupBy(*key, "part").agg(collect_set("home").alias("homes"))
    parts_by_region = materialize(
        parts.groupBy(*key).agg(collect_list(struct("part", "homes")).alias("parts"))
    )
    num_entries = parts_by_region.selectExpr(
        "coalesce(sum(size(flatten(parts.homes))), 0)"
    ).first()[0]
    return (
        assigned.selectExpr(
            "*",
            "explode(array_distinct(transform(lists, list -> list DIV span))) AS region",
        )
        .selectExpr("*", "filter(lists, list -> list DIV span = region) AS probed")
        .join(broadcast_if_small(parts_by_region, num_entries), key, "left")
        .selectExpr(
            "*",
            "inline(concat(array(struct(0L AS part, probed AS homes)), coalesce(parts, array())))",
        )
        .selectExpr(
            "*",
            "region = home DIV span AND part = core AS is_stored",
            "CASE part WHEN 0 THEN probed WHEN core THEN array() ELSE array_intersect(probed, homes) END AS asked",
        )
        .filter("is_stored OR size(asked) > 0")
    )


def _compute_tile_grids(probes: DataFrame, key: list[str]) -> DataFrame:
    """For parts larger than one tile, return the number of stored blocks (``across``) and query blocks (``down``)."""
    stored = probes.filter("is_stored").selectExpr(
        *key, "capacity", "-1 AS place", "home AS list"
    )
    list_entries = stored.union(
        probes.selectExpr(*key, "capacity", "posexplode(asked)")
    )
    count_exprs = (
        "count_if(place < 0) AS stored",
        "count_if(place >= 0) AS queries",
        "count_if(place = 0) AS senders",
    )
    total_exprs = (
        "ceil(sum(stored) / capacity) AS across",
        "ceil(sum(senders) / capacity) AS down",
        "sum(double(stored) * queries) AS pairs",
    )
    list_counts = list_entries.groupBy(*key, "capacity", "list").agg(
        *map(expr, count_exprs)
    )
    return (
        list_counts.groupBy(*key, "capacity")
        .agg(*map(expr, total_exprs))
        .selectExpr(
            "*",
            f"ceil(sqrt(pairs / greatest(across * down, 1) / {_TILE_PAIRS})) AS cuts",
        )
        .filter("across > 1 OR down > 1 OR cuts > 1")
        .selectExpr(*key, "across * cuts AS across", "down * cuts AS down")
    )


def _assign_tiles(indexed: DataFrame, list_rows: int, tile_rows: int) -> DataFrame:
    """Replicate nodes across their part's tile grid: stored nodes along one column, and queries along one row."""
    key = ["label", "width", "region", "part"]
    probes = _visits(indexed, list_rows, tile_rows)
    grids = materialize(_compute_tile_grids(probes, key))
    with_grids = probes.join(
        broadcast_if_small(grids, grids.count()), key, "left"
    ).fillna(1, ["across", "down"])
    stored_tiles = "if(is_stored, transform(sequence(0, down - 1), y -> struct(own_x AS x, y AS y)), array())"
    query_tiles = "if(size(asked) > 0, transform(sequence(0, across - 1), x -> struct(x AS x, own_y AS y)), array())"
    return (
        with_grids.filter("across > 0")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), across) AS own_x",
            "pmod(xxhash64(node), down) AS own_y",
        )
        .selectExpr("*", f"inline(array_union({stored_tiles}, {query_tiles}))")
        .selectExpr(
            *key,
            *("x", "y", "node", "copies", "embedding", "home"),
            "if(y = own_y, asked, array()) AS asked",
            "if(is_stored AND x = own_x, struct(lists, codes, error), NULL) AS entry",
        )
    )


def _search(
    tiles: DataFrame, index: Callable[[], IvfPqIndex], threshold: float
) -> DataFrame:
    """Search each tile, returning partial ``links`` counts per node and spanning forest edges to a ``root``."""

    def search_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        links = np.zeros(len(tile), np.int64)
        forests = [np.empty((2, 0), np.int64)]
        for stored, queries, adjacency in _iter_match_blocks(tile, index(), threshold):
            links[stored] += adjacency @ copies[queries]
            links[queries] += copies[stored] @ adjacency
            forests.append(
                np.stack(
                    _block_spanning_forest(nodes[stored], nodes[queries], adjacency)
                )
            )
        node, root = spanning_forest(*np.concatenate(forests, axis=1))
        results = [
            pa.table({"node": nodes[links > 0], "links": links[links > 0]}),
            pa.table({"node": node, "root": root}),
        ]
        return pa.concat_tables(results, promote_options="default")

    return tiles.groupBy("label", "width", "region", "part", "x", "y").applyInArrow(
        search_tile, _MATCH_SCHEMA
    )


def _iter_match_blocks(
    tile: pa.Table, index: IvfPqIndex, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of stored row indices, query row indices and their adjacency matrix.

    When two nodes probe each other's lists, the pair is counted once, with the smaller node id as the query.
    """
    entries = tile["entry"].combine_chunks()
    query_lists = tile["asked"].combine_chunks()
    stored_rows = np.flatnonzero(entries.is_valid())
    entries = entries.drop_null()
    if not len(entries):
        return
    codes = np.frombuffer(
        b"".join(entries.field("codes").to_pylist()), np.uint8
    ).reshape(len(entries), -1)
    max_sq_distance = (
        math.sqrt(2 - 2 * threshold)
        + entries.field("error").to_numpy()[:, None]
        + _ROUNDING_TOLERANCE
    ) ** 2
    vectors = to_matrix(tile["embedding"])
    probed_lists = to_matrix(entries.field("lists"))
    nodes = tile["node"].to_numpy()
    home_lists = tile["home"].to_numpy()
    query_rows = offsets_to_segment_ids(
        lengths_to_offsets(query_lists.value_lengths().to_numpy())
    )
    entries_by_list = _group_indices_by_value(home_lists[stored_rows])
    probes_by_list = _group_indices_by_value(query_lists.flatten().to_numpy())

    for list_id in entries_by_list.keys() & probes_by_list.keys():
        for entry_idx, probe_idx in product(
            entries_by_list[list_id], probes_by_list[list_id]
        ):
            stored = stored_rows[entry_idx]
            queries = query_rows[probe_idx]
            query_vectors = _normalize_rows(vectors[queries])
            points = np.zeros((len(queries), index.width), np.float32)
            points[:, : query_vectors.shape[1]] = query_vectors[:, : index.width]
            candidates = (
                index.asymmetric_distances(points, list_id, codes[entry_idx])
                <= max_sq_distance[entry_idx]
            )
            matches = _verify_candidates(
                _normalize_rows(vectors[stored]),
                query_vectors,
                candidates & (stored[:, None] != queries),
                threshold,
            )
            row_mask = matches.any(axis=1)
            column_mask = matches.any(axis=0)
            if row_mask.any():
                stored = stored[row_mask]
                queries = queries[column_mask]
                query_home_lists, inverse = np.unique(
                    home_lists[queries], return_inverse=True
                )
                is_mutual = (
                    probed_lists[entry_idx[row_mask], :, None] == query_home_lists
                ).any(axis=1)[:, inverse]
                yield stored, queries, matches[row_mask][:, column_mask] & (
                    ~is_mutual | (nodes[queries] < nodes[stored, None])
                )


def _group_indices_by_value(values: np.ndarray) -> dict[int, list[np.ndarray]]:
    """Map each distinct value to its indices, split into chunks of bounded size."""
    order = np.argsort(values)
    distinct, starts = np.unique(values[order], return_index=True)
    groups = zip(distinct.tolist(), np.split(order, starts[1:]))
    return {
        value: np.array_split(indices, math.ceil(len(indices) / _ROWS_PER_STEP))
        for value, indices in groups
    }


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def _verify_candidates(
    stored: np.ndarray, queries: np.ndarray, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the candidate pairs whose exact cosine similarity is at least ``threshold``.

    With many candidates, a single matrix multiplication is faster than gathering the pairs.
    """
    if np.count_nonzero(candidates) * stored.shape[1] > _VALUES_PER_STEP:
        return candidates & (stored @ queries.T >= threshold)
    matches, (rows, columns) = np.zeros_like(candidates), np.nonzero(candidates)
    matches[rows, columns] = (
        np.einsum("ij,ij->i", stored[rows], queries[columns]) >= threshold
    )
    return matches


def _block_spanning_forest(
    stored: np.ndarray, queries: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of a block's matches.

    Stored nodes with the same first neighbour have their edges merged, which keeps the edge list small.
    """
    rows = np.flatnonzero(adjacency.any(axis=1))
    first_neighbor = adjacency.argmax(axis=1)
    rows = rows[np.argsort(first_neighbor[rows])]
    hubs, starts = np.unique(first_neighbor[rows], return_index=True)
    hub_idx, neighbors = np.nonzero(np.logical_or.reduceat(adjacency[rows], starts))
    return spanning_forest(
        np.append(stored[rows], queries[neighbors]),
        queries[np.append(first_neighbor[rows], hubs[hub_idx])],
    )
