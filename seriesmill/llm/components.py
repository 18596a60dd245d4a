"""Distributed connected components for graphs too large for a single machine.

Each iteration alternates the large-star and small-star operations of Kiveris et al. (2014): an
edge is relinked to the smallest neighbour of its smaller endpoint, and a node's smaller neighbours
are merged. Tasks run the second step as a local union-find, which reduces the iteration count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from seriesmill.cluster import materialize
from seriesmill.llm.batches import rebatch_by_group
from seriesmill.llm.frames import join_lookup

EDGE_SCHEMA = "node long, root long"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left`` and ``right`` in place; ``roots`` maps each member to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each of the sorted ``nodes`` to its root, excluding self-loops."""
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})


def _contract_edges(edges: DataFrame, batch_edges: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["node"], batch_edges):
            endpoints = np.concatenate(
                [batch["node"].to_numpy(), batch["root"].to_numpy()]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            roots = np.arange(len(nodes))
            union_sets(roots, *np.split(node_indices, 2))
            yield build_star_edges(nodes, roots)

    return edges.mapInArrow(contract_partition, EDGE_SCHEMA)


def connected_components(edges: DataFrame, batch_edges: int = 500_000) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the same two columns, with ``node`` greater than ``root``. Each task contracts
    ``batch_edges`` edges at a time and emits one edge per node, and the join on roots is salted,
    so high-degree nodes do not cause skew in either column.
    """
    node_endpoint = struct(col("node").alias("root"), col("root").alias("above"))
    root_endpoint = struct("root", lit(None).cast("long").alias("above"))
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(_contract_edges(sorted_edges, batch_edges))
        parent_lookup = materialize(
            edges.select(inline(array(node_endpoint, root_endpoint)))
            .groupBy("root")
            .agg(
                F.min("above").alias("above"),
                count("above").alias("parents"),
                count_if(col("above").isNull()).alias("matches"),
            )
            .filter((col("matches") > 0) | (col("parents") > 1))
        )
        if not parent_lookup.filter(col("parents") > 0).count():
            return edges
        joined_edges = join_lookup(edges, parent_lookup, "root")
        relinked_edges = joined_edges.select(
            "node", coalesce("above", "root").alias("root")
        )
        edges = _contract_edges(relinked_edges, batch_edges)
