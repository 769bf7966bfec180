"""SimHash near-duplicate detection using the pigeonring principle (Qin and Xiao, 2018).

Arrange the ``m`` segments of a fingerprint in a ring. If two fingerprints differ in at most ``d``
bits, some segment starts a chain in which, for every ``n``, the first ``n`` segments differ in at
most ``n * d / m`` bits. The chain's prefix (``head``) provides the join keys, the rest prunes
candidate pairs, and only the remaining pairs get the full Hamming distance check. There are no
false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    min_by,
    struct,
)
from xxhash import xxh64_intdigest

from cotejo.llm.buckets import Pairs, link_within_buckets, with_component_id
from cotejo.llm.corpus import select_one_row_per_key, row_key, text_or_empty
from cotejo.operators.joins import expanded_join
from cotejo.sinks.scratch import materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max
# Shuffling one midpoint costs about as much as this many pairwise comparisons within a bucket.
_MIDPOINT_COST = 32
_VISITS_PER_TASK = 4_000_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a signed bigint.

    The text is split on ASCII whitespace, with A-Z lower-cased. Each shingle of ``shingle_words``
    words (or the whole text, if shorter) is joined with spaces and hashed with XXH64. A bit is set
    if it is set in more than half of the hashes, so ties give 0. A text with no words hashes to 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_fingerprint(value.as_buffer().to_pybytes(), shingle_words)
            for value in texts
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return simhash(text)


@dataclass(frozen=True)
class Ring:
    """Segment masks and chain thresholds for a maximum Hamming distance ``d``.

    With ``2d + 1`` segments, the threshold increases by one bit every second segment.
    """

    max_distance: int

    @property
    def n_segments(self) -> int:
        return min(2 * self.max_distance + 1, _FINGERPRINT_BITS)

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed in a chain's first ``length`` segments."""
        return length * self.max_distance // self.n_segments

    def segment(self, index: int) -> int:
        index %= self.n_segments
        low, high = (
            _FINGERPRINT_BITS * boundary // self.n_segments
            for boundary in (index, index + 1)
        )
        return (1 << high) - (1 << low)

    def chain(self, start: int, length: int) -> int:
        return sum(map(self.segment, range(start, start + length)))

    def keys(self, head: int) -> Iterator[tuple[int, int]]:
        """Yield ``(start, mask)`` for each allowed mismatch pattern in a ``head``-segment prefix.

        Two fingerprints within ``max_distance`` are equal under some mask for their chain's start.
        """
        for mismatches in combinations(range(head), self.budget(head)):
            if all(
                rank < self.budget(offset + 1) for rank, offset in enumerate(mismatches)
            ):
                for start in range(self.n_segments):
                    ignored_mask = sum(
                        self.segment(start + offset) for offset in mismatches
                    )
                    yield start, self.chain(start, head) - ignored_mask

    def head_for(self, n_fingerprints: int, bucket_rows: int) -> int:
        """Return the shortest prefix length averaging at most ``bucket_rows`` random rows per bucket."""
        prefix_lengths = range(2, self.n_segments, 2) or [1]
        for head in prefix_lengths:
            key_bits = _FINGERPRINT_BITS * (head - self.budget(head)) / self.n_segments
            if n_fingerprints <= bucket_rows * 2**key_bits:
                return head
        return prefix_lengths[-1]


def _verifier(ring: Ring, head: int, rows: pa.RecordBatch):
    fingerprints = rows["node"].to_numpy().view(np.uint64)
    starts = rows["start"].to_numpy()
    all_starts = range(ring.n_segments)
    chains = [
        (
            np.array([ring.chain(start, length) for start in all_starts], np.uint64)[
                starts
            ],
            length,
        )
        for length in range(head + 1, ring.n_segments)
    ]

    def verify(left: np.ndarray, right: np.ndarray) -> Pairs:
        for masks, length in chains:
            distances = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[right]) & masks[left]
            )
            is_candidate = distances <= ring.budget(length)
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right])
            <= ring.max_distance
        )
        return left[is_match], right[is_match]

    return verify


def _link_through_midpoints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(node, root)`` edges with the same connected components as pairwise matching.

    Two matching fingerprints have a midpoint in Hamming space, and both match the fingerprint
    nearest that point. Each fingerprint is therefore exploded to all points within half the
    distance and compared only with the nearest fingerprint at each point. The cost per fingerprint
    is constant, and the number of rows per point is bounded by the number of points per fingerprint.
    """
    probes = nodes.selectExpr("node", "node AS point", "-1 AS bit")
    for _ in range(ceil(max_distance / 2)):
        # Flip bits in ascending order; the index past the last bit is a sentinel for "no flip".
        next_bits = expr(
            f"sequence(least(bit + 1, {_FINGERPRINT_BITS}), {_FINGERPRINT_BITS})"
        )
        flipped_point = expr(
            f"if(bit < {_FINGERPRINT_BITS}, point ^ shiftleft(1L, bit), point)"
        )
        probes = probes.withColumn("bit", explode(next_bits)).withColumn(
            "point", flipped_point
        )
    distance_window = Window.partitionBy("point").orderBy(
        expr("bit_count(node ^ point)"), "node"
    )
    nearest = first("node").over(
        distance_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        probes.select("node", nearest.alias("root"))
        .where(f"bit_count(node ^ root) BETWEEN 1 AND {max_distance}")
        .distinct()
    )


def with_fingerprint_components(
    rows: DataFrame,
    max_distance: int = 4,
    *,
    bucket_rows: int = 128,
    block_rows: int = 2048,
    crowd_rows: int | None = None,
) -> DataFrame:
    """Add ``component`` and ``component_id`` to materialized ``(doc_id, fingerprint)`` rows.

    Fingerprints are deduplicated before the search. Join keys lengthen as the corpus grows to keep
    about ``bucket_rows`` unrelated fingerprints per bucket, and buckets larger than ``block_rows``
    are split across tasks. Hot buckets, those larger than ``crowd_rows``, are linked through
    midpoints instead of pairwise, so the work is linear in the size of a near-duplicate cluster.
    ``crowd_rows`` defaults to the size at which midpoints become cheaper. These tuning parameters
    do not affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS // 2:
        raise ValueError("max_distance must be from 0 to 31")
    rows = rows.withColumn("node", col("fingerprint"))
    ring = Ring(max_distance)
    head = ring.head_for(rows.count(), bucket_rows)
    keys_sql = ", ".join(
        f"named_struct('start', {start}Y, "
        f"'bucket', xxhash64({key_index}, node & {np.uint64(mask).astype(np.int64)}L))"
        for key_index, (start, mask) in enumerate(ring.keys(head))
    )
    distinct_nodes = rows.groupBy("node").agg(count("*").alias("copies"))
    entries = distinct_nodes.selectExpr("node", "copies", f"inline(array({keys_sql}))")
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("size"))
    candidate_buckets = materialize(bucket_sizes.where("size > 1"))
    n_points = sum(
        comb(_FINGERPRINT_BITS, n_flips)
        for n_flips in range(ceil(max_distance / 2) + 1)
    )
    is_hot = col("size") > (crowd_rows or _MIDPOINT_COST * n_points)

    members = expanded_join(entries, candidate_buckets.where(~is_hot), ["bucket"])
    edges = link_within_buckets(
        members, partial(_verifier, ring, head), block_rows
    ).drop("n_links")
    if not (hot_buckets := candidate_buckets.where(is_hot)).isEmpty():
        nodes = materialize(
            expanded_join(entries, hot_buckets, ["bucket"]).select("node").distinct()
        )
        partitioned_nodes = nodes.repartition(
            ceil(nodes.count() * n_points / _VISITS_PER_TASK), "node"
        )
        edges = edges.union(_link_through_midpoints(partitioned_nodes, max_distance))
    return with_component_id(rows, "doc_id", edges).drop("node")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``fingerprint`` and near-duplicate group of each ``(doc_id, text)`` row.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component``
    identifies the connected component, ``component_id`` is its smallest document id, and
    ``row_key`` identifies the row.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Duplicate rows
    are preserved, and rows that share only an id are separate documents. ``component_id`` ignores
    null ids, so it is null only if every id in the component is null. Texts are not truncated,
    other columns are ignored, and empty input returns an empty DataFrame.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    rows = materialize(docs.select("doc_id", row_key(), fingerprint_col))
    return with_fingerprint_components(rows, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` group, with all columns."""
    canonical_key = min_by("row_key", struct(isnull("doc_id"), "doc_id", "row_key"))
    groups = find_near_duplicates(docs, shingle_words, max_distance).groupBy(
        "component"
    )
    return select_one_row_per_key(docs, groups.agg(canonical_key.alias("row_key")))
