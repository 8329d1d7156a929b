"""Distributed connected components. The edge list stays partitioned across the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from finpanel.llm.groups import rebatch_by_key
from finpanel.operators.joins import broadcast_if_small, join_aggregated
from finpanel.storage import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_BATCH = 500_000


def spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` to its ``root``, the smallest node in its component.

    ``edges`` is the per-task output of ``spanning_forest``, so a node has at most one outgoing edge per
    task, regardless of its degree. Each iteration partitions the edges by node, contracts each batch,
    and then redirects edges from a root to that root's own root (pointer jumping). Edges are never
    partitioned by root, so a giant component causes no task skew. Each iteration is materialized to
    shared storage.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "node", EDGES_PER_BATCH):
            node, root = spanning_forest(
                batch["node"].to_numpy(), batch["root"].to_numpy()
            )
            yield pa.record_batch({"node": node, "root": root})

    while True:
        forest = materialize(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(contract_edges, EDGE_SCHEMA)
        )
        endpoints = forest.selectExpr(
            "stack(2, node, root, root, NULL) AS (root, parent)"
        )
        unresolved = materialize(
            endpoints.groupBy("root")
            .agg(F.min("parent").alias("parent"), count("*").alias("links"))
            .filter("parent IS NOT NULL AND links > 1")
            .drop("links")
        )
        if not (num_unresolved := unresolved.count()):
            return forest
        edges = forest.join(
            broadcast_if_small(unresolved, num_unresolved), "root", "left"
        )
        edges = edges.selectExpr("node", "coalesce(parent, root) AS root")


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace the ``id`` of each ``node`` with ``component_id``, the smallest ``id`` in its component."""
    with_roots = nodes.join(find_component_roots(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_ids = with_roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return join_aggregated(with_roots, component_ids, ["root"]).drop("root", "id")
