"""Near-duplicate embedding detection using lattice LSH and exact cosine similarity verification."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from cotejo.llm.buckets import Pairs, link_within_buckets, with_component_id
from cotejo.llm.cores import link_cores
from cotejo.llm.lattice import LatticeHash
from cotejo.operators.joins import expanded_join, skew_join
from cotejo.sinks.scratch import materialize

_IS_COMPARABLE_SQL = (
    "label IS NOT NULL AND exists(vector, x -> x <> 0) "
    "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
)
_DIGEST_SQL = "concat_ws(':', xxhash64(1, label, vector), xxhash64(2, label, vector))"
_VECTORS_PER_BATCH = 1000
_ELEMENTS_PER_BATCH = 1 << 20


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to zero-padded float64 rows, scaled by powers of two to avoid overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _assign_cells(hashing: LatticeHash) -> Column:
    @arrow_udf("array<bigint>")
    def lattice_cells(vectors: pa.Array, salts: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        cells = np.empty((len(vectors), hashing.tables * hashing.probes), np.int64)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for rows in np.split(
                indices, range(_VECTORS_PER_BATCH, len(indices), _VECTORS_PER_BATCH)
            ):
                matrix = _to_scaled_matrix(vectors.take(rows))
                unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                cells[rows] = hashing.cells(unit_vectors, salts.to_numpy()[rows])
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1) * cells.shape[1], cells.ravel()
        )

    return lattice_cells("vector", xxhash64("label", size("vector")))


def _build_frequent_cell_masks(cells: np.ndarray) -> np.ndarray:
    """Return a bitmask per row marking its membership in the 64 most frequent cells."""
    _, inverse, counts = np.unique(cells, return_inverse=True, return_counts=True)
    most_frequent = np.argsort(-counts)[:64]
    bits = np.zeros(len(counts), np.uint64)
    bits[most_frequent] = 1 << np.arange(len(most_frequent), dtype=np.uint64)
    return np.bitwise_or.reduce(bits[inverse.reshape(len(cells), -1)], axis=1)


def _verifier(hashing: LatticeHash, rows: pa.RecordBatch):
    matrix = _to_scaled_matrix(rows["vector"])
    norms = np.linalg.norm(matrix, axis=1)
    labels = rows["label"].dictionary_encode().indices.to_numpy()
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    cores = rows["core"].to_numpy()
    cells = (
        rows["cells"]
        .flatten()
        .to_numpy()
        .reshape(len(rows), hashing.tables, hashing.probes)
    )
    # Mask the current and later cells with a unique per-row sentinel so they never match.
    sentinels = -1 - np.arange(len(rows))[:, None, None]
    earlier_cells = np.where(
        cells < rows["bucket"].to_numpy()[:, None, None], cells, sentinels
    )
    cell_masks = _build_frequent_cell_masks(earlier_cells)
    earlier_cells = np.ascontiguousarray(earlier_cells.transpose(1, 2, 0))
    batch_size = max(1, _ELEMENTS_PER_BATCH // matrix.shape[1])

    def verify(left: np.ndarray, right: np.ndarray) -> Pairs:
        """Verify each candidate pair only in its first shared cell, so it is counted once."""
        # In a dense cluster, this check filters out nearly all pairs seen in an earlier cell.
        is_new = (cell_masks[left] & cell_masks[right] == 0) & (
            cores[left] != cores[right]
        )
        left, right = left[is_new], right[is_new]
        for table in earlier_cells:
            is_new = ~(table[:, left][:, None] == table[:, right][None, :]).any((0, 1))
            left, right = left[is_new], right[is_new]
        dot_products = np.empty(len(left))
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            dot_products[batch] = np.einsum(
                "ij,ij->i", matrix[left[batch]], matrix[right[batch]]
            )
        is_match = dot_products / (norms[left] * norms[right]) >= hashing.threshold
        is_match &= (labels[left] == labels[right]) & (lengths[left] == lengths[right])
        return left[is_match], right[is_match]

    return verify


def _find_shared_cells(memberships: DataFrame) -> DataFrame:
    """Return cells with multiple vectors, keeping the lowest cell id per distinct member set."""
    return (
        memberships.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            F.min("node").alias("lowest"),
            bit_xor(xxhash64("node")).alias("digest"),
        )
        .where("size > 1")
        .groupBy("size", "lowest", "digest")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size")
    )


def _explode_cells(vectors: DataFrame, column: str = "node") -> DataFrame:
    return vectors.select(column, explode("cells").alias("bucket"))


def _link_dense_cell_cores(
    vectors: DataFrame, dense_cells: DataFrame, threshold: float
) -> DataFrame:
    """Run ``link_cores`` on the vectors in dense cells, grouping each by its largest cell."""
    assignments = (
        expanded_join(_explode_cells(vectors), dense_cells, ["bucket"])
        .groupBy("node")
        .agg(max_by("bucket", struct("size", "bucket")).alias("crowd"))
    )
    return materialize(
        link_cores(expanded_join(vectors, assignments, ["node"]), threshold)
    )


def _find_unresolved_cells(
    shared_cells: DataFrame, core_vectors: DataFrame
) -> DataFrame:
    """Return cells not covered by a single core, with their ``main_core`` and its size."""
    largest_cores = (
        _explode_cells(core_vectors, "core")
        .groupBy("bucket", col("core").alias("main_core"))
        .agg(count("*").alias("core_size"))
        .groupBy("bucket")
        .agg(F.max(struct("core_size", "main_core")).alias("largest"))
        .select("bucket", "largest.*")
    )
    cells = expanded_join(shared_cells, largest_cores, ["bucket"], "left")
    return cells.fillna({"core_size": 0}).where("size > core_size")


def _find_links(vectors: DataFrame, hashing: LatticeHash, block_rows: int) -> DataFrame:
    """Return ``(node, root, n_links)`` rows, counting each link once, in a core or in a cell."""

    def get_cell_members(cells: DataFrame, node_attributes: DataFrame) -> DataFrame:
        memberships = expanded_join(_explode_cells(vectors), cells, ["bucket"])
        return expanded_join(memberships, node_attributes, ["node"])

    verifier = partial(_verifier, hashing)
    shared_cells = materialize(_find_shared_cells(_explode_cells(vectors)))
    if (dense_cells := shared_cells.where(col("size") > block_rows)).isEmpty():
        members = get_cell_members(
            shared_cells, vectors.withColumn("core", col("node"))
        )
        return link_within_buckets(members, verifier, block_rows)

    core_links = _link_dense_cell_cores(vectors, dense_cells, hashing.threshold)
    with_cores = skew_join(
        vectors, core_links.selectExpr("node", "root AS core"), ["node"], "left"
    )
    cells = _find_unresolved_cells(shared_cells, with_cores.where("core IS NOT NULL"))
    members = (
        get_cell_members(cells, with_cores.withColumn("core", coalesce("core", "node")))
        .withColumn("in_core", expr("core <=> main_core"))
        .drop("main_core")
    )
    return link_within_buckets(members, verifier, block_rows).union(core_links)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    *,
    label: str | None = "label",
    recall: float = 0.999999,
    unrelated: float = 0.0,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if their ``label`` columns match (not checked if ``label`` is None) and
    their double-precision cosine similarity is at least ``threshold``. A pair exactly at the
    threshold is found with probability ``recall``, and more similar pairs with higher probability.
    Pairs below it are never linked. ``n_links`` is the number of other rows linked directly,
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the row with
    that id.

    Exact duplicates are hashed once, and only vectors that share a cell are shuffled. Cells with
    more than ``block_rows`` vectors are split across tasks, after the links in their dense core are
    counted without enumerating pairs. ``unrelated`` is the typical cosine similarity of
    non-duplicates; cells are sized to separate such vectors.

    A row has no links if its label is null or its vector is null, empty, zero or contains a null or
    non-finite value. Vectors of different lengths are never linked. Repeated rows count as
    duplicates and are all returned. A row with a null id is kept only if its component has no
    non-null id. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 <= unrelated < threshold <= 1 and 0 < recall < 1):
        raise ValueError("need 0 <= unrelated < threshold <= 1 and 0 < recall < 1")
    label_col = col(label) if label else lit(0)
    rows = embeddings.select(
        "vec_id", col("embedding").alias("vector"), label_col.alias("label")
    )
    max_label_count = rows.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    hashing = LatticeHash.sized(threshold, recall, max_label_count, unrelated, seed)

    distinct = (
        rows.where(_IS_COMPARABLE_SQL)
        .groupBy("label", "vector")
        .agg(count("*").alias("copies"))
    )
    vectors = materialize(
        distinct.withColumns(
            {
                "node": monotonically_increasing_id(),
                "digest": expr(_DIGEST_SQL),
                "cells": _assign_cells(hashing),
            }
        )
    )
    links = materialize(_find_links(vectors.drop("digest"), hashing, block_rows))

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("partners"))
    nodes = vectors.select("digest", "node", "copies").join(link_counts, "node", "left")
    ids = rows.selectExpr(
        "vec_id", f"CASE WHEN {_IS_COMPARABLE_SQL} THEN {_DIGEST_SQL} END AS digest"
    )
    ids_with_nodes = materialize(skew_join(ids, nodes, ["digest"], "left"))
    return with_component_id(ids_with_nodes, "vec_id", links).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )
