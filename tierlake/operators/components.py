"""Connected components by iterative graph contraction.

In each iteration, tasks compute the local components of their edges and label each with a randomly
chosen member node. Local components that share a node form the edges of the next, much smaller
graph. The number of iterations is logarithmic in the graph size, regardless of its diameter
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

The result does not depend on how edges are partitioned, so a high-degree node can be split across
several tasks. Once the remaining graph fits in one chunk, a single task processes it.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, xxhash64

from tierlake.operators.joins import lookup_join
from tierlake.scratch import materialize, materialize_with_count
from tierlake.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Limits the number of edges that a task buffers in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def min_reachable_nodes(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, for nodes indexed from 0."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _find_local_components(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the node with the lowest hash in its local component."""

    def concat_endpoints(src_col: str, dst_col: str) -> pa.Array:
        return pa.concat_arrays(
            [batch[name] for name in (src_col, dst_col) for batch in chunk]
        )

    encoded = concat_endpoints("a", "b").dictionary_encode()
    codes = encoded.indices.to_numpy()
    node_hashes = np.empty(len(encoded.dictionary), np.int64)
    node_hashes[codes] = concat_endpoints("a_lot", "b_lot").to_numpy()
    hash_order = np.argsort(node_hashes)
    nodes = encoded.dictionary.take(hash_order)
    src, dst = np.split(np.argsort(hash_order)[codes], 2)
    roots = nodes.take(min_reachable_nodes(src, dst, len(nodes)))
    return pa.record_batch({"node": nodes, "piece": roots})


def _contract_edges(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_buffered = [], 0
        for batch in batches:
            for start in range(0, len(batch), edges_per_chunk):
                chunk.append(batch.slice(start, edges_per_chunk))
                n_buffered += len(chunk[-1])
                if n_buffered >= edges_per_chunk:
                    yield _find_local_components(chunk)
                    chunk, n_buffered = [], 0
        if chunk:
            yield _find_local_components(chunk)

    hash_exprs = {f"{endpoint}_lot": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
    return edges.withColumns(hash_exprs).mapInArrow(
        contract_partition, edges.toDF("node", "piece").schema
    )


def _partition_by_node(edges: DataFrame) -> DataFrame:
    symmetric_edges = array(
        struct("a", "b"), struct(edges["b"].alias("a"), edges["a"].alias("b"))
    )
    return edges.select(inline(symmetric_edges)).hint("rebalance", "a")


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the `component` of every `node` in the edges (`a`, `b`), ignoring self-loops.

    Each component is labelled with an arbitrary one of its nodes.
    """
    edges = edges.select("a", "b").filter(col("a") != col("b"))
    label_history = []
    for seed in count():
        edges, n_edges = materialize_with_count(edges)
        if n_edges <= edges_per_chunk:
            break
        local_components = materialize(
            _contract_edges(_partition_by_node(edges), seed, edges_per_chunk)
        )
        label_history.append(
            local_components.groupBy("node").agg(F.min("piece").alias("component"))
        )
        overlaps = lookup_join(local_components, label_history[-1], ["node"]).filter(
            col("piece") != col("component")
        )
        edges = overlaps.drop("node").toDF("a", "b").distinct()

    final_components = _contract_edges(edges.coalesce(1), seed, edges_per_chunk)
    labels = materialize(final_components.toDF("node", "component"))
    for previous_labels in reversed(label_history):
        labels = lookup_join(
            previous_labels, labels.toDF("component", "merged"), ["component"]
        ).select("node", coalesce("merged", "component").alias("component"))
    return labels
