"""Pairwise comparison within hash buckets, without shuffling or emitting the pairs.

Large buckets are split into blocks, and each pair of blocks is compared in its own *tile*. This
bounds the rows a task holds regardless of bucket size, and every pair is compared exactly once.
Each task emits only a spanning forest of the links it finds and the link count for each node.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from cotejo.llm.arrays import iter_bounded_slices, concat_ranges
from cotejo.operators.components import (
    connected_components,
    find_component_roots,
    with_component,
)
from cotejo.operators.joins import skew_join

Pairs = tuple[np.ndarray, np.ndarray]
# Takes a record batch and returns a function that filters pairs of row indices to the linked ones.
Verifier = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], Pairs]]

_PAIRS_PER_BATCH = 1 << 15


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    bucket = batch["bucket"].to_numpy()
    tile = batch["tile"].to_numpy()
    return np.flatnonzero(
        np.r_[True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])]
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if last_tile_start := _find_tile_starts(buffer)[-1]:
            yield buffer[:last_tile_start]
            buffer = buffer[last_tile_start:]
    if buffer is not None:
        yield buffer


def _iter_candidate_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield row index pairs per tile, pairing side 0 with itself and side -1 with side 1."""
    side = batch["side"].to_numpy()
    starts = _find_tile_starts(batch)
    sizes = np.diff(np.r_[starts, len(batch)])
    ends = np.repeat(starts + sizes, sizes)
    n_right_rows = np.repeat(np.add.reduceat(side > 0, starts, dtype=np.int64), sizes)
    indices = np.arange(len(batch))
    counts = np.select([side == 0, side < 0], [ends - indices - 1, n_right_rows], 0)
    for chunk in iter_bounded_slices(counts, _PAIRS_PER_BATCH):
        yield np.repeat(indices[chunk], counts[chunk]), concat_ranges(
            ends[chunk] - counts[chunk], counts[chunk]
        )


def _link_partition(
    verifier: Verifier, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        verify = verifier(batch)
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        roots = np.arange(len(batch))
        n_links = np.zeros(len(batch), np.int64)
        for candidates in _iter_candidate_pairs(batch):
            left, right = verify(*candidates)
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = find_component_roots(len(batch), roots[left], roots[right])[roots]
        links = pa.record_batch(
            {"node": nodes, "root": nodes[roots], "n_links": n_links}
        )
        yield links.filter(n_links > 0)


def link_within_buckets(
    members: DataFrame, verifier: Verifier, block_size: int
) -> DataFrame:
    """Return ``(node, root, n_links)`` for each tile in which a node has links.

    ``members`` contains the ``bucket``, its ``size``, a ``node``, the number of ``copies`` the node
    represents, and any columns the verifier needs. ``root`` is a node in the same connected
    component, and ``n_links`` is the sum of ``copies`` over the node's neighbors in the tile.

    If ``core_size`` of a bucket's members (but not all) are marked ``in_core``, the links among
    them are already known, so they are compared only with non-core members.
    """
    if "in_core" not in members.columns:
        members = members.withColumns({"in_core": lit(False), "core_size": lit(0)})
    n_noncore, n_core = (
        f"ceil(({n}) / {block_size})" for n in ("size - core_size", "core_size")
    )
    n_blocks = f"({n_noncore} + {n_core})"
    node_hash = "xxhash64(node)"
    block_sql = f"if(in_core, {n_noncore} + pmod({node_hash}, {n_core}), pmod({node_hash}, {n_noncore}))"
    other_blocks_sql = f"sequence(0, if(in_core, {n_noncore}, {n_blocks}) - 1)"
    return (
        members.withColumn("block", expr(block_sql))
        .withColumn("other", explode(expr(other_blocks_sql)))
        .withColumn(
            "tile", expr(f"least(block, other) * {n_blocks} + greatest(block, other)")
        )
        .withColumn("side", expr("tinyint(sign(block - other))"))
        .drop("size", "core_size", "in_core", "block", "other")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
        .mapInArrow(
            partial(_link_partition, verifier),
            "node bigint, root bigint, n_links bigint",
        )
    )


def with_component_id(df: DataFrame, id_column: str, links: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``, and that component's smallest id as ``component_id``."""
    edges = links.where("node <> root").select("node", "root")
    labeled = with_component(df, "node", connected_components(edges))
    component_ids = labeled.groupBy("component").agg(
        F.min(id_column).alias("component_id")
    )
    return skew_join(labeled, component_ids, ["component"], "left")
