"""Connected components and root resolution, each in a logarithmic number of Spark iterations."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from bookyield.operators.keys import skew_safe_join
from bookyield.operators.reuse import checkpoint_iteration

# Limits task memory: 500,000 edges per chunk at Spark's default of 10,000 rows per Arrow batch.
_BATCHES_PER_CHUNK = 50


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate (node, neighbour) edges regardless of direction and drop self-loops."""
    endpoints = least("node", "neighbour").alias("node"), greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return edges.filter(col("node") != col("neighbour")).select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a `leader`: the node with the lowest seeded hash in any of its chunk-local components."""

    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column).alias(f"{column}_draw")

    def find_local_components(
        left: np.ndarray, right: np.ndarray, node_count: int
    ) -> np.ndarray:
        parents = np.arange(node_count)
        while (left != right).any():
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while (parents != (grandparents := parents[parents])).any():
                parents = grandparents
            left, right = parents[left], parents[right]
        return parents

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            node, neighbour, node_hash, neighbour_hash = pa.Table.from_batches(
                chunk
            ).columns
            endpoints = pa.concat_arrays(
                [*node.chunks, *neighbour.chunks]
            ).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices] = np.concatenate([node_hash, neighbour_hash])
            hash_order = np.argsort(hashes)
            nodes = endpoints.dictionary.take(hash_order)
            ranks = np.argsort(hash_order)[endpoints.indices]
            leaders = nodes.take(find_local_components(*np.split(ranks, 2), len(nodes)))
            yield pa.record_batch({"node": nodes, "neighbour": leaders})

    candidates = edges.select(
        "*", hash_node("node"), hash_node("neighbour")
    ).mapInArrow(find_local_leaders, edges.schema)
    return candidates.groupBy("node").agg(
        min_by("neighbour", hash_node("neighbour")).alias("leader")
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    leader_lookup = leaders.select(
        col("node").alias(column), col("leader").alias("_new")
    )
    return (
        skew_safe_join(df, leader_lookup, [column], "left")
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected node in the undirected (node, neighbour) edges with a representative of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): every node merges into a random leader
    from its neighbourhood. Each iteration removes a constant fraction of the nodes regardless of topology, so
    long chains converge quickly. Edges are partitioned evenly, never by node or component, and each task
    fully contracts its local edges, which avoids a long tail of small iterations.
    """
    leader_mappings = []
    for seed in count():
        edges, edge_count = checkpoint_iteration(_normalize_edges(edges))
        if not edge_count:
            break
        leaders, _ = checkpoint_iteration(_elect_leaders(edges, seed))
        leader_mappings.append(leaders)
        edges = _relabel(_relabel(edges, "node", leaders), "neighbour", leaders)

    labels = leader_mappings.pop() if leader_mappings else _elect_leaders(edges, seed)
    for mapping in reversed(leader_mappings):
        labels = _relabel(mapping, "leader", labels)
    return labels.select("node", col("leader").alias("component"))


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Follow `parent` links and return each `node` with its `root` row as a struct and the distance in `steps`.

    `nodes` must have one row per node and is read more than once, so materialize it first. A node with a null
    or unknown parent is its own root; a node whose ancestry contains a cycle has a null root and null steps.

    Uses pointer doubling: each iteration points unresolved nodes at their ancestor's ancestor, and nodes without
    a parent skip the loop. Depths are contiguous, so if an iteration resolves no node, all remaining nodes lead
    to cycles.
    """
    node_struct = struct(*(name for name in nodes.columns if name != "parent"))
    has_parent = col("parent").isNotNull()
    is_resolved = col("root").isNotNull()
    parents = nodes.select(
        col("node").alias("parent"),
        lit(1).alias("steps"),
        when(~has_parent, node_struct).alias("root"),
    )
    initial_paths = skew_safe_join(
        nodes.filter(has_parent), parents, ["parent"], "left"
    ).select(
        "node",
        col("parent").alias("ancestor"),
        coalesce("steps", lit(0)).cast("bigint").alias("steps"),
        when(col("steps").isNull(), node_struct).otherwise(col("root")).alias("root"),
    )
    paths, unresolved_count = checkpoint_iteration(initial_paths, ~is_resolved)

    resolved_paths: list[DataFrame] = []
    previous_unresolved_count = None
    while unresolved_count not in (0, previous_unresolved_count):
        previous_unresolved_count = unresolved_count
        ancestor_paths = reduce(DataFrame.union, resolved_paths, paths).select(
            col("node").alias("ancestor"),
            struct("ancestor", "steps", "root").alias("onward"),
        )
        resolved_paths.append(paths.filter(is_resolved))
        extended_paths = skew_safe_join(
            paths.filter(~is_resolved), ancestor_paths, ["ancestor"]
        ).select(
            "node",
            "onward.ancestor",
            (col("steps") + col("onward.steps")).alias("steps"),
            "onward.root",
        )
        paths, unresolved_count = checkpoint_iteration(extended_paths, ~is_resolved)

    traced = reduce(DataFrame.union, resolved_paths, paths).select(
        "node", "root", when(is_resolved, col("steps"))
    )
    return (
        nodes.filter(~has_parent)
        .select("node", node_struct.alias("root"), lit(0).alias("steps"))
        .union(traced)
    )
