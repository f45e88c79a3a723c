"""Connected components by iterative graph contraction.

In each iteration, every task contracts its edges in bounded batches to one root per local component.
A node assigned different roots in different batches creates edges between those roots, and these
edges form the next, smaller graph. Roots are chosen by a hash that is reseeded every iteration, so
even a long chain converges in O(log n) iterations.

The first iteration distributes edges evenly, reducing any high-degree node to one edge per batch.
Later iterations partition edges by node, which contracts chains faster.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.plans.lookups import join_lookup
from spendlens.sources.scratch import materialize, materialize_with_stats

EDGES_PER_BATCH = 1_000_000

# Pickle the task functions below by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges(node, other)``. The component ID is an arbitrary member."""
    forests = [_find_local_roots(edges.distinct(), 0, edges_per_batch)]
    while (
        root_edges := materialize_with_stats(_edges_between_roots(forests[-1]))
    ).row_count:
        forests.append(
            _find_local_roots(
                _partition_edges_by_node(root_edges.frame),
                len(forests),
                edges_per_batch,
            )
        )

    # The last forest has no edges between roots, so its roots are final. Propagate them back through earlier forests.
    components = forests.pop().distinct().toDF("node", "component")
    for forest in reversed(forests):
        roots = forest.groupBy("node").agg(F.min("root").alias("root"))
        components = join_lookup(
            roots, components.toDF("root", "component"), ["root"]
        ).select("node", F.coalesce("component", "root").alias("component"))
    return components


def _edges_between_roots(forest: DataFrame) -> DataFrame:
    # A node has one row per batch it appears in, so the window stays small even for high-degree nodes.
    min_root = F.min("root").over(Window.partitionBy("node"))
    root_pairs = forest.select(F.col("root").alias("tied"), min_root.alias("other"))
    return (
        root_pairs.filter(F.col("tied") != F.col("other"))
        .distinct()
        .toDF("node", "other")
    )


def _partition_edges_by_node(edges: DataFrame) -> DataFrame:
    bidirectional_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    # Rebalancing splits oversized partitions; the resulting pieces are reconnected in the next iteration.
    return bidirectional_edges.hint("rebalance", "node").sortWithinPartitions("node")


def _find_local_roots(edges: DataFrame, seed: int, edges_per_batch: int) -> DataFrame:
    node_type = edges.schema["node"].dataType.simpleString()
    ranked = edges.select(
        "node",
        "other",
        F.xxhash64("node", F.lit(seed)),
        F.xxhash64("other", F.lit(seed)),
    )
    return materialize(
        ranked.mapInArrow(
            lambda batches: _contract_edges(batches, edges_per_batch),
            f"node {node_type}, root {node_type}",
        )
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], edges_per_batch: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows >= edges_per_batch:
            yield _find_roots(buffer.slice(0, edges_per_batch))
            buffer = buffer.slice(edges_per_batch)
    if buffer is not None and buffer.num_rows:
        yield _find_roots(buffer)


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``(node, other, node rank, other rank)`` to the reachable node with the smallest rank."""
    node, other, node_rank, other_rank = edges.columns
    endpoints = pa.concat_arrays(node.chunks + other.chunks).dictionary_encode()
    codes = endpoints.indices.to_numpy()

    # Index the nodes from 0 in rank order, so the smallest index has the smallest rank.
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = pa.concat_arrays(node_rank.chunks + other_rank.chunks).to_numpy()
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    left, right = np.argsort(rank_order)[codes].reshape(2, -1)
    return pa.record_batch(
        [nodes, nodes.take(label_components(left, right, len(nodes)))],
        names=["node", "root"],
    )


def label_components(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each node with the smallest index in its component, using vectorized union-find with path compression."""
    root = np.arange(node_count)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root
