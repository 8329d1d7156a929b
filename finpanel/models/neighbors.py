"""A k-nearest-neighbour join that uses a pivot tree to prune the search space.

Candidates are recursively partitioned into the Voronoi cells of sampled pivots (Lu et al., VLDB 2012)
until the leaves are small. Each level is stored as a table, so the size of the tree is not limited.
A query first searches its nearest leaf to get a search radius, then the leaves that intersect that
radius. To handle skew, large cells are split into shards and the rows routed to them are salted into lanes,
so every task compares two blocks of bounded size.

An exact search reaches more leaves as the data grow, so it avoids replicating each query to every leaf.
Queries are stored once in batches and candidates once in slices. Each task reads one batch and one slice,
and compares each query only with the leaves it was routed to.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from finpanel.operators.joins import broadcast_if_small
from finpanel.storage import materialize
from finpanel.workers import register_pickle_by_value, to_matrix

# Maximum number of leaves probed per query in an approximate search.
APPROXIMATE_PROBES = 10

_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 4096
# Well above the rounding error of a dot product, relative to the squared norms of its vectors.
_ROUNDING_TOLERANCE = 1e-12
# To bound its radius, an exact search probes this many leaves and summarises the k nearest with this many distances.
_RADIUS_PROBES = 6
_RADIUS_SKETCH_SIZE = 48
# Approximate number of neighbours selected, and later merged, per chunk of a query batch.
_NEIGHBORS_AT_ONCE = 1 << 19
_MATCHES_SCHEMA = "batch bigint, first bigint, keys binary, found binary"

# Maps (probe rows, probe vectors, build rows, build vectors) within one cell to result columns.
CompareFunction = Callable[[pa.Table, np.ndarray, pa.Table, np.ndarray], dict]


@dataclass(frozen=True)
class CellLayout:
    """Tuning parameters: mean leaf size, maximum average fan-out, and per-task block, batch and slice sizes.

    They trade pruning against overhead and do not affect the results of an exact search.
    """

    cell_rows: int = 256
    fan_out: int = 1024
    block_rows: int = 4096
    batch_rows: int = 16_384
    slice_rows: int = 131_072

    def level_rows(self, candidates: int) -> list[int]:
        """Return the mean cell size at each level, from the top down."""
        num_leaves = max(candidates / self.cell_rows, 1)
        num_levels = max(math.ceil(math.log(num_leaves, self.fan_out)), 1)
        return [
            round(self.cell_rows * num_leaves ** (height / num_levels))
            for height in reversed(range(num_levels))
        ]


def _squared_distance_bounds(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on pairwise squared distances, using a single matrix product."""
    sq_norm_sums = np.vecdot(left, left)[:, None] + np.vecdot(right, right)
    estimate = sq_norm_sums - 2 * left @ right.T
    tolerance = _ROUNDING_TOLERANCE * sq_norm_sums
    return np.maximum(estimate - tolerance, 0), estimate + tolerance


def _compute_pair_distances(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute Euclidean distances for the given row pairs, summing in feature order so that ties stay exact."""
    result = np.empty(len(rows))
    for start in range(0, len(result), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        result[chunk] = np.cumsum(
            np.square(left[rows[chunk]] - right[columns[chunk]]), axis=1
        )[:, -1]
    return np.sqrt(result)


def _assign_to_cells(
    members: pa.Table, vectors: np.ndarray, children: pa.Table, pivots: np.ndarray
) -> dict:
    _, upper = _squared_distance_bounds(vectors, pivots)
    assignments = {
        "cell": children["child"].take(upper.argmin(axis=1)),
        "offset": np.sqrt(upper.min(axis=1)),
    }
    return {
        "neighbor": members["neighbor"],
        "features": members["features"],
        **assignments,
    }


def _route_queries(
    k: int,
    probes: float,
    queries: pa.Table,
    vectors: np.ndarray,
    children: pa.Table,
    pivots: np.ndarray,
) -> dict:
    """Route queries to the child cells not pruned by extent or Voronoi boundary, with a lower ``bound`` on distance."""
    extents = children["extent"].to_numpy()
    sizes = children["size"].to_numpy()
    lower, upper = _squared_distance_bounds(vectors, pivots)
    nearest = upper.argmin(axis=1)
    # Rounding error may have placed a candidate slightly outside its cell boundary.
    tolerance = (
        16 * _ROUNDING_TOLERANCE * np.square(np.linalg.norm(pivots, axis=1) + extents)
    )
    sq_distance_diff = (
        lower - upper.min(axis=1, keepdims=True) - tolerance - tolerance[nearest, None]
    )
    pivot_distances = np.sqrt(_squared_distance_bounds(pivots[nearest], pivots)[1])
    bounds = np.maximum(
        sq_distance_diff / np.maximum(2 * pivot_distances, np.finfo(float).eps),
        np.sqrt(lower) - extents,
    )
    bounds = np.maximum(bounds, queries["bound"].to_numpy()[:, None])

    order = np.lexsort((upper, bounds))
    probe_mask = (np.arange(len(pivots)) < probes) | (
        np.cumsum(sizes[order], axis=1) - sizes[order] < k
    )
    rows, ranks = np.nonzero(
        probe_mask
        & (
            np.take_along_axis(bounds, order, 1)
            <= queries["radius"].to_numpy()[:, None]
        )
    )
    columns = order[rows, ranks]
    routes = {
        "query": queries["query"].take(rows),
        "cell": children["child"].take(columns),
        "size": sizes[columns],
    }
    return {**routes, "bound": bounds[rows, columns], "gap": upper[rows, columns]}


def _search(
    k: int,
    queries: pa.Table,
    vectors: np.ndarray,
    candidates: pa.Table,
    block: np.ndarray,
) -> dict:
    """Find the k nearest candidates in one block within each query's radius, breaking ties by row order."""
    lower, upper = _squared_distance_bounds(vectors, block)
    kth = min(k, len(block)) - 1
    threshold = np.minimum(
        np.partition(upper, kth)[:, kth], np.square(queries["radius"].to_numpy())
    )
    rows, columns = np.nonzero(lower <= threshold[:, None])
    distances = _compute_pair_distances(vectors, block, rows, columns)
    top_k = np.lexsort((columns, distances, rows))[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ]
    pairs = {
        "query": queries["query"].take(rows[top_k]),
        "neighbor": candidates["neighbor"].take(columns[top_k]),
    }
    return {**pairs, "distance": distances[top_k]}


def _serialize_table(table: pa.Table, codec: str) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=codec, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _pack_partitions(
    df: DataFrame, key: str, count: int, name: str, order: str | None = None
) -> DataFrame:
    """Hash-partition by ``key`` into ``count`` partitions and materialize each as one binary value in column ``name``."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            yield pa.RecordBatch.from_pydict(
                {
                    name: [
                        _serialize_table(
                            table.sort_by(order) if order else table, "lz4"
                        )
                    ]
                }
            )

    packed_df = df.repartitionById(count, pmod(F.hash(key), lit(count))).mapInArrow(
        serialize_partition, f"{name} binary"
    )
    return materialize(packed_df.withColumn(f"{name}_number", spark_partition_id()))


def _places(group_ids: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its group. ``group_ids`` must be sorted."""
    sizes = np.bincount(group_ids)
    return np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


class _CandidateSlice:
    """A hash partition of the candidates, holding a random subset of each leaf, sorted by ``cell``."""

    def __init__(self, members: pa.Table):
        self.neighbors = members["neighbor"]
        self.vectors = to_matrix(members["features"])
        self.lengths = np.vecdot(self.vectors, self.vectors)
        cells, starts, sizes = np.unique(
            members["cell"].to_numpy(), return_index=True, return_counts=True
        )
        self.leaves = dict(zip(cells, map(slice, starts, starts + sizes)))

    def _visits(self, queries: pa.Table) -> Iterator[tuple[np.ndarray, slice]]:
        routes = queries["cells"].combine_chunks()
        cells = routes.flatten().to_numpy()
        order = np.argsort(cells)
        query_rows = np.arange(len(routes)).repeat(routes.value_lengths().to_numpy())[
            order
        ]
        unique_cells, starts = np.unique(cells[order], return_index=True)
        for cell, rows in zip(unique_cells, np.split(query_rows, starts[1:])):
            if cell in self.leaves:
                for start in range(0, len(rows), _QUERY_BATCH_SIZE):
                    yield rows[start : start + _QUERY_BATCH_SIZE], self.leaves[cell]

    def contenders(self, queries: pa.Table, k: int) -> tuple[np.ndarray, ...]:
        """Find the members that may be among the k nearest within each query's ``cells`` and ``radius``.

        Returns query indices, member indices and upper bounds on their squared distances, sorted by query and bound.
        """
        vectors = to_matrix(queries["features"])
        thresholds = np.square(queries["radius"].to_numpy())
        sq_norms = np.vecdot(vectors, vectors)
        scaled_vectors = -2 * vectors

        def prune(matches: list[tuple]) -> tuple[np.ndarray, ...]:
            rows, columns, lower, upper = map(np.concatenate, zip(*matches))
            order = np.argsort(upper)
            order = order[
                np.argsort(
                    rows.astype(np.min_scalar_type(len(vectors)))[order], kind="stable"
                )
            ]
            kth = order[_places(rows[order]) == k - 1]
            thresholds[rows[kth]] = np.minimum(thresholds[rows[kth]], upper[kth])
            selected = order[(lower <= thresholds[rows])[order]]
            return rows[selected], columns[selected], lower[selected], upper[selected]

        matches, unpruned_count = [
            (np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0))
        ], 0
        for query_rows, leaf in self._visits(queries):
            bounds = scaled_vectors[query_rows] @ self.vectors[leaf].T
            bounds += (1 - _ROUNDING_TOLERANCE) * self.lengths[leaf]
            bounds += (1 - _ROUNDING_TOLERANCE) * sq_norms[query_rows, None]
            match_indices = np.flatnonzero(bounds <= thresholds[query_rows, None])
            if len(match_indices) > 2 * k * len(query_rows):
                tolerance = (
                    2
                    * _ROUNDING_TOLERANCE
                    * (sq_norms[query_rows] + self.lengths[leaf].max())
                )
                thresholds[query_rows] = np.minimum(
                    thresholds[query_rows],
                    np.partition(bounds, k - 1)[:, k - 1] + tolerance,
                )
                match_indices = np.flatnonzero(bounds <= thresholds[query_rows, None])
            rows, columns = np.divmod(match_indices, bounds.shape[1])
            rows, columns, lower = (
                query_rows[rows],
                leaf.start + columns,
                bounds.take(match_indices),
            )
            matches.append(
                (
                    rows,
                    columns,
                    lower,
                    lower
                    + 2
                    * _ROUNDING_TOLERANCE
                    * (sq_norms[rows] + self.lengths[columns]),
                )
            )
            if (unpruned_count := unpruned_count + len(rows)) > 4 * _NEIGHBORS_AT_ONCE:
                matches, unpruned_count = [prune(matches)], 0
        rows, columns, _, upper = prune(matches)
        return rows, columns, upper


def _sketch_distances(
    depth: int, step: int, queries: pa.Table, members: _CandidateSlice
) -> pa.Table:
    """Sample every ``step``-th of each query's ``depth`` smallest distances; each bounds ``step`` more members."""
    rows, _, upper = members.contenders(queries, depth)
    sample_mask = _places(rows) % step == step - 1
    return pa.table({"row": rows[sample_mask], "distance": np.sqrt(upper[sample_mask])})


def _find_neighbor_pairs(
    k: int, queries: pa.Table, members: _CandidateSlice
) -> pa.Table:
    rows, columns, _ = members.contenders(queries, k)
    distances = _compute_pair_distances(
        to_matrix(queries["features"]), members.vectors, rows, columns
    )
    return pa.table(
        {
            "row": rows,
            "distance": distances,
            "neighbor": members.neighbors.take(columns),
        }
    )


def _compare_tiles(
    compare: Callable, at_once: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each chunk of a query batch with a slice, yielding the serialized matches and matched query keys."""
    for tile in tiles:
        for batch_number, packed_batch, packed_slice in zip(
            tile["batch_number"].to_pylist(), tile["batch"], tile["slice"]
        ):
            queries = _deserialize_table(packed_batch)
            members = _CandidateSlice(_deserialize_table(packed_slice))
            for start in range(0, len(queries), at_once):
                chunk = queries.slice(start, at_once)
                if len(matches := compare(chunk, members)):
                    rows = matches["row"].unique()
                    keys = pa.table({"row": rows, "query": chunk["query"].take(rows)})
                    payload = {
                        "keys": _serialize_table(keys, "zstd"),
                        "found": _serialize_table(matches, "zstd"),
                    }
                    yield pa.RecordBatch.from_pylist(
                        [{"batch": batch_number, "first": start, **payload}]
                    )


def _merge_slice_results(rank_range: range, slice_results: pa.Table) -> pa.Table:
    """Merge all slices' matches for a query chunk, rank them by distance and neighbour, and keep ``rank_range``."""
    matches, keys = (
        pa.concat_tables(map(_deserialize_table, slice_results[name])).combine_chunks()
        for name in ("found", "keys")
    )
    flattened = matches.flatten()
    order = pc.sort_indices(
        flattened,
        [(i, "ascending") for i in range(flattened.num_columns)],
        null_placement="at_start",
    )
    ranks = _places(matches["row"].take(order).to_numpy()) + 1
    rank_mask = (ranks >= rank_range.start) & (ranks < rank_range.stop)
    selected = matches.take(order.filter(rank_mask))
    queries = keys["query"].take(pc.index_in(selected["row"], keys["row"]))
    value_columns = {name: selected[name] for name in selected.column_names[1:]}
    return pa.table(
        {"query": queries, **value_columns, "place": ranks[rank_mask].astype(np.int32)}
    )


def _compare_within_cells(
    probe_df: DataFrame,
    build_df: DataFrame,
    order: str,
    compare: CompareFunction,
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Within each ``cell``, compare every probe-side lane with each of the build-side ``shards``, sorted by ``order``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_in_chunks(probe_table: pa.Table, block: pa.Table) -> Iterator[pa.Table]:
        block_vectors = to_matrix(block["features"])
        for start in range(0, len(probe_table), _QUERY_BATCH_SIZE):
            chunk = probe_table.slice(start, _QUERY_BATCH_SIZE)
            yield pa.table(
                compare(chunk, to_matrix(chunk["features"]), block, block_vectors)
            ).cast(arrow_schema)

    def compare_tile(probe_table: pa.Table, block: pa.Table) -> pa.Table:
        if not len(probe_table) or not len(block):
            return arrow_schema.empty_table()
        return pa.concat_tables(compare_in_chunks(probe_table, block.sort_by(order)))

    skewed_cells = materialize(
        probe_df.groupBy("cell")
        .agg(ceil(F.count("*") / block_rows).alias("lanes"))
        .where("lanes > 1")
    )
    skewed_cells = broadcast_if_small(skewed_cells, skewed_cells.count())
    probe_df, build_df = (
        df.join(skewed_cells, "cell", "left").fillna(1, "lanes")
        for df in (probe_df, build_df)
    )
    probe_key = "query" if "query" in probe_df.columns else "neighbor"
    probe_df = probe_df.selectExpr(
        "*",
        "explode(sequence(0L, shards - 1)) AS shard",
        f"pmod(xxhash64({probe_key}), lanes) AS lane",
    )
    build_df = build_df.selectExpr(
        "*",
        f"pmod(xxhash64({order}), shards) AS shard",
        "explode(sequence(0L, lanes - 1)) AS lane",
    )
    # Both sides may share lineage. Re-alias the columns to avoid ambiguous self-join references.
    build_df, tile_keys = build_df.toDF(*build_df.columns), ["cell", "shard", "lane"]
    return (
        probe_df.groupBy(tile_keys)
        .cogroup(build_df.groupBy(tile_keys))
        .applyInArrow(compare_tile, schema)
    )


@dataclass(frozen=True)
class PivotTree:
    """An index of candidates by leaf ``cell``, with one table per level of each child cell's pivot, size and extent."""

    members: DataFrame
    levels: list[DataFrame]
    block_rows: int

    @classmethod
    def build(cls, candidates: DataFrame, layout: CellLayout) -> PivotTree:
        """Build the index from a stored or materialized DataFrame of ``neighbor`` and ``features``."""
        schema = f"neighbor {dict(candidates.dtypes)['neighbor']}, features array<double>, cell bigint, offset double"
        members = candidates.selectExpr("neighbor", "features", "0L AS cell")
        levels = []
        sample_hash = xxhash64("neighbor", "features", "cell")
        # Carry each cell's pivot to the next level so that it has a child even if none of its members is sampled.
        parent_pivots = members.orderBy(sample_hash).limit(1).select("cell", "features")
        for cell_rows in layout.level_rows(candidates.count()):
            sampled = (
                members.where(sample_hash % cell_rows == 0)
                .select("cell", "features")
                .union(parent_pivots)
                .distinct()
            )
            pivots = materialize(
                sampled.selectExpr(
                    "*", "xxhash64(cell, features) AS child", "1L AS shards"
                )
            )
            assigned = _compare_within_cells(
                members.selectExpr("*", "1L AS shards"),
                pivots,
                "child",
                _assign_to_cells,
                schema,
                layout.block_rows,
            )
            members = materialize(assigned)
            cell_stats = members.groupBy(col("cell").alias("child")).agg(
                F.count("*"), F.max("offset")
            )
            levels.append(
                materialize(
                    pivots.join(cell_stats.toDF("child", "size", "extent"), "child")
                )
            )
            parent_pivots = levels[-1].selectExpr("child AS cell", "features")
        return cls(members, levels, layout.block_rows)

    def leaves(self, queries: DataFrame, k: int, probes: float = math.inf) -> DataFrame:
        """Return the nearest ``probes`` leaves within each query's ``radius``, or more if needed to cover k members."""
        schema = f"query {dict(queries.dtypes)['query']}, cell bigint, size bigint, bound double, gap double"
        nearest_first = Window.partitionBy("query").orderBy("bound", "gap", "cell")
        preceding_size = F.sum("size").over(nearest_first) - col("size")
        should_probe = (row_number().over(nearest_first) <= probes) | (
            preceding_size < k
        )
        frontier = queries.selectExpr("*", "0L AS cell", "0D AS bound")
        for level in self.levels:
            probe_df = frontier.selectExpr("*", "1L AS shards")
            routes = _compare_within_cells(
                probe_df,
                level,
                "child",
                partial(_route_queries, k, probes),
                schema,
                self.block_rows,
            )
            if probes < math.inf and level is not self.levels[0]:
                routes = routes.withColumn("wanted", should_probe).where("wanted")
            routes = materialize(routes.select("query", "cell", "size", "bound"))
            frontier = routes.join(queries, "query")
        return routes

    def search(self, queries: DataFrame, leaves: DataFrame, k: int) -> DataFrame:
        """Return the k nearest members within each query's ``radius`` from every block of the given ``leaves``."""
        dtypes = dict(queries.dtypes + self.members.dtypes)
        schema = (
            f"query {dtypes['query']}, neighbor {dtypes['neighbor']}, distance double"
        )
        shards_expr = f"ceil(size / {self.block_rows}) AS shards"
        large_leaves = (
            self.levels[-1].selectExpr("child AS cell", shards_expr).where("shards > 1")
        )
        build_df = self.members.join(
            broadcast_if_small(large_leaves, large_leaves.count()), "cell", "left"
        ).fillna(1, "shards")
        probe_df = leaves.selectExpr("query", "cell", shards_expr).join(
            queries, "query"
        )
        return _compare_within_cells(
            probe_df, build_df, "neighbor", partial(_search, k), schema, self.block_rows
        )


def _find_exact_neighbors(
    tree: PivotTree, queries: DataFrame, k: int, candidates: int, layout: CellLayout
) -> DataFrame:
    """Scan the slices twice: first a few nearby leaves to get a tight radius, then all leaves within that radius."""
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    query_count = queries.count()
    slice_count = max(math.ceil(candidates / layout.slice_rows), 1)
    chunk_size = max(_NEIGHBORS_AT_ONCE // k, 1)
    batch_count = max(
        math.ceil(query_count / layout.batch_rows),
        min(parallelism // slice_count, query_count // _QUERY_BATCH_SIZE),
        1,
    )
    slices = _pack_partitions(
        tree.members.drop("offset"), "neighbor", slice_count, "slice", order="cell"
    )
    dtypes = dict(queries.dtypes + tree.members.dtypes)

    def scan_slices(
        query_df: DataFrame,
        leaves: DataFrame,
        compare: Callable,
        rank_range: range,
        columns: str,
    ) -> DataFrame:
        schema = f"query {dtypes['query']}, {columns}, place int"
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        routed = query_df.join(
            leaves.groupBy("query").agg(collect_list("cell").alias("cells")), "query"
        )
        tiles = _pack_partitions(routed, "query", batch_count, "batch").crossJoin(
            slices.hint("shuffle_replicate_nl")
        )
        return (
            tiles.mapInArrow(
                partial(_compare_tiles, compare, chunk_size), _MATCHES_SCHEMA
            )
            .repartition(
                max(batch_count, query_count // (4 * chunk_size)), "batch", "first"
            )
            .groupBy("batch", "first")
            .applyInArrow(
                lambda group: _merge_slice_results(rank_range, group)
                .select(arrow_schema.names)
                .cast(arrow_schema),
                schema,
            )
        )

    step = math.ceil(k / _RADIUS_SKETCH_SIZE)
    sketch_size = math.ceil(k / step)
    depth = step * min(sketch_size, math.ceil(1.5 * sketch_size / slice_count) + 1)
    unbounded = queries.withColumn("radius", lit(math.inf))
    nearby_leaves = tree.leaves(unbounded, 2 * k + step * slice_count, _RADIUS_PROBES)
    radii = scan_slices(
        unbounded,
        nearby_leaves,
        partial(_sketch_distances, depth, step),
        range(sketch_size, sketch_size + 1),
        "distance double",
    )
    radius = coalesce("distance", lit(math.inf)).alias("radius")
    bounded = materialize(
        queries.join(radii, "query", "left").select("query", "features", radius)
    )
    neighbor_ddl = f"neighbor {dtypes['neighbor']}, distance double"
    return scan_slices(
        bounded,
        tree.leaves(bounded, k),
        partial(_find_neighbor_pairs, k),
        range(1, k + 1),
        neighbor_ddl,
    )


def nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    query_keys: Sequence[str],
    neighbor_columns: Sequence[str],
    probes: float = math.inf,
    layout: CellLayout = CellLayout(),
) -> DataFrame:
    """Find the ``k`` nearest candidates for each query by Euclidean distance on ``features``.

    Returns the structs ``query`` and ``neighbor``, the exact ``distance`` and the one-based rank ``place``.
    Ties are broken by ascending ``neighbor_columns``. The search is exact unless ``probes``
    limits the leaves searched per query, in which case its cost is fixed but it may miss neighbours.
    """
    if k < 1:
        raise ValueError(f"The number of neighbours must be positive, not {k}")
    candidates = materialize(_limit_duplicate_vectors(candidates, neighbor_columns, k))
    queries = materialize(
        queries.select(struct(*query_keys).alias("query"), "features")
    )
    adjusted_layout = replace(
        layout,
        cell_rows=max(layout.cell_rows, k),
        block_rows=max(layout.block_rows, 8 * k),
    )
    if probes == math.inf:
        # Each extra level replicates a query to every cell it reaches, so prefer larger leaves to a deeper tree.
        candidate_count = candidates.count()
        leaf_rows = max(
            adjusted_layout.cell_rows,
            min(
                math.ceil(candidate_count / layout.fan_out),
                2 * adjusted_layout.block_rows,
            ),
        )
        tree = PivotTree.build(
            candidates, replace(adjusted_layout, cell_rows=leaf_rows)
        )
        return _find_exact_neighbors(tree, queries, k, candidate_count, layout)
    tree = PivotTree.build(candidates, adjusted_layout)

    def select_top_k(pairs: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query").orderBy("distance", "neighbor")
        )
        return pairs.withColumn("place", rank).where(col("place") <= k)

    unbounded = queries.withColumn("radius", lit(math.inf))
    nearest_leaves = tree.leaves(unbounded, k, probes=1)
    initial_matches = materialize(
        select_top_k(tree.search(unbounded, nearest_leaves, k)).drop("place")
    )
    bounded = materialize(
        queries.join(
            initial_matches.groupBy("query").agg(F.max("distance").alias("radius")),
            "query",
        )
    )
    remaining_leaves = tree.leaves(bounded, k, probes).join(
        nearest_leaves, ["query", "cell"], "left_anti"
    )
    return select_top_k(
        initial_matches.union(tree.search(bounded, remaining_leaves, k))
    )


def _limit_duplicate_vectors(
    candidates: DataFrame, columns: Sequence[str], k: int
) -> DataFrame:
    """Keep the first k duplicates of each vector. The rest can never be selected, so tasks drop them before the shuffle."""
    df = candidates.select(struct(*columns).alias("neighbor"), "features")
    duplicate_rank = row_number().over(
        Window.partitionBy("features").orderBy("neighbor")
    )
    return df.withColumn("copy", duplicate_rank).where(col("copy") <= k).drop("copy")


register_pickle_by_value(__name__)
