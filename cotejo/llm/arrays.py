"""NumPy and Arrow helpers for processing a batch of texts within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; oversized items get their own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_slices(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, about ``n_bytes`` per slice, to bound a task's memory use."""
    return iter_bounded_slices(pc.binary_length(texts).to_numpy(), n_bytes)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between successive ``offsets``."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offset_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text i consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    raw_offsets = token_lists.offsets.to_numpy()
    words = tokens.filter(is_nonempty).dictionary_encode()
    offsets = raw_offsets - np.searchsorted(np.flatnonzero(~is_nonempty), raw_offsets)
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix uint64 hashes with an xorshift, then multiply by 2**64 over the golden ratio."""
    return (hashes ^ (hashes >> 29)) * np.uint64(0x9E3779B97F4A7C15)
