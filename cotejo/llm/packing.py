"""Pack documents into training sequences with first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Pieces are distributed evenly across
partitions in random order and packed in independent groups, so a task packs one group at a time.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, octet_length, xxhash64

from cotejo.llm.arrays import (
    to_binary_array,
    iter_bounded_slices,
    lengths_to_offsets,
    concat_ranges,
)
from cotejo.llm.corpus import select_id_and_text
from cotejo.llm.encoding import TOKEN_ID_DTYPE, Encoder, Vocabulary

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint"
_PLACED_PIECE_SCHEMA = f"struct<{_PIECE_SCHEMA}, offset bigint>"
_SEQUENCE_SCHEMA = f"sequence_id bigint, n_tokens bigint, ids binary, pieces array<{_PLACED_PIECE_SCHEMA}>"
_TEXT_BYTES_PER_TASK = 32 << 20


def pack_first_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Assign each item to the first bin it fits in; return the bin indices and in-bin offsets.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space
    in its subtree, so finding and updating a bin takes logarithmic time.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


def _encode_and_split(
    encoder: Callable[[], Encoder], capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids, offsets in encoder().encode(batches):
        doc_tokens = np.diff(offsets)
        n_pieces = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
        starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
        bounds = np.r_[offsets[doc_indices] + starts, len(ids)]
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": starts,
                "length": np.diff(bounds),
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(ids, bounds),
            }
        )


def _rebatch_by_tokens(
    batches: Iterator[pa.RecordBatch], n_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``n_tokens``, merging the last two since a short one packs poorly."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        slices = list(iter_bounded_slices(pending["length"].to_numpy(), n_tokens))
        yield from (pending[row_slice] for row_slice in slices[:-2])
        pending = pending[slices[-2:][0].start :]
    if pending is not None:
        yield pending


def _pack_group(
    group: pa.RecordBatch, first_id: int, id_dtype: np.dtype, capacity: int, pad_id: int
) -> pa.RecordBatch:
    longest_first = np.argsort(-group["length"].to_numpy(), kind="stable")
    placements = pack_first_fit(
        group["length"].to_numpy()[longest_first].tolist(), capacity
    )
    bins, offsets = map(np.array, placements)
    bin_order = np.argsort(bins, kind="stable")
    group = group.take(longest_first[bin_order])
    bins = bins[bin_order]
    offsets = offsets[bin_order]

    token_counts = np.bincount(bins, group["length"].to_numpy()).astype(np.int64)
    bounds = lengths_to_offsets(
        np.where(np.bitwise_count(token_counts) == 1, token_counts, capacity)
    )
    ids = np.full(bounds[-1], pad_id, TOKEN_ID_DTYPE)
    for position, piece in zip(bounds[bins] + offsets, group["ids"], strict=True):
        piece = np.frombuffer(piece.as_buffer(), id_dtype)
        ids[position : position + len(piece)] = piece

    pieces = group.drop_columns("ids").append_column("offset", pa.array(offsets))
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(token_counts)),
            "n_tokens": token_counts,
            "ids": to_binary_array(ids, bounds),
            "pieces": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(bins)), pieces.to_struct_array()
            ),
        }
    )


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    *,
    pad_id: int = 0,
    group_tokens: int = 2_000_000,
    seed: int = 0,
) -> DataFrame:
    """Pack ``(doc_id, text)`` into sequences of at most ``capacity`` token ids.

    Each output row has a unique ``sequence_id`` (not consecutive), ``n_tokens`` excluding padding,
    ``ids`` as little-endian unsigned 32-bit integers, and an ordered ``pieces`` array with each
    piece's ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens`` and ``offset`` in the
    sequence. A sequence is padded to ``capacity`` unless its length is a power of two. Each task
    packs about ``group_tokens`` tokens at a time.

    A null or empty text encodes to just the end-of-text token. Each row is a separate document,
    even if its id is null or duplicated. ``seed`` determines the order of equal-length pieces.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    id_dtype = vocabulary.narrowest_type()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for group in _rebatch_by_tokens(batches, group_tokens):
            sequences = _pack_group(group, next_id, id_dtype, capacity, pad_id)
            next_id += len(sequences)
            yield sequences

    texts = select_id_and_text(docs)
    n_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 1
    split_docs = partial(
        _encode_and_split,
        vocabulary.encoder_per_worker(docs.sparkSession, id_dtype),
        capacity,
    )
    return (
        texts.mapInArrow(split_docs, f"{_PIECE_SCHEMA}, ids binary")
        .repartition(ceil(n_bytes / _TEXT_BYTES_PER_TASK))
        .sortWithinPartitions(xxhash64(lit(seed), "doc_id", "start", "ids"))
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its slice of the sequence's ``ids``."""
    id_bytes = TOKEN_ID_DTYPE.itemsize
    return sequences.selectExpr("sequence_id", "ids", "inline(pieces)").withColumn(
        "ids",
        expr(f"substring(ids, int(offset * {id_bytes} + 1), int(length * {id_bytes}))"),
    )
