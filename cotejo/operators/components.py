"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node it is known to be connected to, which
shrinks the graph by a constant factor regardless of topology. Each task follows full paths within
its own batch of edges to find that node, so a few iterations are usually enough.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from cotejo.operators.joins import skew_join
from cotejo.sinks.scratch import materialize


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node ID in each node's component, for nodes 0 to n_nodes - 1."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def _rebatch_by_rows(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _propose_merges(
    at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edge_table in _rebatch_by_rows(batches, at_once):
        a, b, hash_a, hash_b = (column.to_numpy() for column in edge_table)
        _, indices, ranks = np.unique(
            np.r_[hash_a, hash_b], return_index=True, return_inverse=True
        )
        nodes = np.r_[a, b][indices]
        roots = find_component_roots(len(nodes), ranks[: len(a)], ranks[len(a) :])
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _compute_merges(edges: DataFrame, seed: int, at_once: int) -> DataFrame:
    return (
        edges.selectExpr("a", "b", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)")
        .mapInArrow(partial(_propose_merges, at_once), "node bigint, component bigint")
        .groupBy("node")
        .agg(expr(f"min_by(component, xxhash64({seed}, component)) AS component"))
    )


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = skew_join(df, merges.toDF(column, "_merged"), [column], "left")
    return joined.withColumn(column, coalesce("_merged", column)).drop("_merged")


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``(node, component)`` for each node in the undirected ``edges`` (two bigint columns).

    A component is identified by one of its nodes. Each task holds about ``edges_per_task`` edges
    at a time, and iteration stops once the remaining edges fit in one such batch. Each iteration
    is materialized to shared storage, so losing an executor only affects the current iteration.
    """
    edges = edges.toDF("a", "b").dropna()
    merge_history = []
    for seed in count():
        edges = materialize(edges.distinct())
        n_partitions = max(1, ceil(edges.count() / edges_per_task))
        merges = materialize(
            _compute_merges(edges.coalesce(n_partitions), seed, edges_per_task)
        )
        merge_history.append(merges)
        if n_partitions == 1:
            break
        edges = _relabel(_relabel(edges, "a", merges), "b", merges).where("a <> b")
    components = merge_history.pop()
    for merges in reversed(merge_history):
        components = _relabel(merges, "component", components)
    return components


def link_by_shared_item(
    df: DataFrame, node: str, item_cols: Sequence[str]
) -> DataFrame:
    """Return the connected components of nodes linked by a shared item.

    Each node is linked only to the item's lowest node, so an item shared by n nodes produces n - 1
    edges. Nodes that share no items are excluded.
    """
    hubs = (
        df.groupBy(*item_cols)
        .agg(F.min(node).alias("_hub"), F.max(node).alias("_highest"))
        .where("_hub < _highest")
    )
    edges = skew_join(df.select(node, *item_cols), hubs, item_cols).where(
        f"{node} <> _hub"
    )
    return connected_components(edges.select(node, "_hub"))


def with_component(df: DataFrame, node: str, components: DataFrame) -> DataFrame:
    """Add a ``component`` column. An isolated node forms its own component."""
    return _relabel(df.withColumn("component", col(node)), "component", components)
