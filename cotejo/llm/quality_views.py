"""The two feature views used to score document quality.

*Content* features describe the text: character classes, words and repetition. *Metadata* features
describe the crawled page regardless of what it says: source, language, size and layout.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    greatest,
    length,
    lit,
    pmod,
    xxhash64,
)
from xxhash import xxh32_intdigest

from cotejo.llm.arrays import (
    TokenizedTexts,
    mix_hashes,
    lengths_to_offsets,
    split_words,
    iter_text_slices,
)
from cotejo.llm.corpus import text_or_empty

VIEWS = ("content", "metadata")

_BYTES_AT_ONCE = 1 << 20
_WORD_BUCKETS = 32
_SOURCE_BUCKETS = 32
_LANGUAGE_BUCKETS = 8
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
    b"|/\\<>[]{}",
    b"#$%&*+=@^_`~",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], float
)
_REPEAT_NGRAM_SIZES = (1, 2, 5)
# Knots for the piecewise-linear encoding of each numeric page feature: the logs of character
# count, line count, bytes per line and bytes per word, and the compression ratio.
_KNOTS = [
    np.linspace(*bounds, 8) for bounds in ((2, 12), (0, 7), (2, 9), (1.4, 2.8), (0, 1))
]


def _compute_word_fraction(flags: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    return np.diff(lengths_to_offsets(flags)[words.offsets]) / np.maximum(
        np.diff(words.offsets), 1
    )


def _compute_repeated_ngram_fractions(words: TokenizedTexts) -> list[np.ndarray]:
    """For each n-gram size, return each text's repeated n-gram count divided by its word count."""
    doc_indices = words.owners.astype(np.uint64)
    n_words = np.diff(words.offsets)
    doc_bits = len(n_words).bit_length()
    codes = words.codes.astype(np.uint64)
    hashes = np.zeros(len(codes) + 1, np.uint64)
    fractions = []
    for ngram_size in range(1, max(_REPEAT_NGRAM_SIZES) + 1):
        hashes = mix_hashes(hashes[:-1] + codes[ngram_size - 1 :] + 1)
        if ngram_size in _REPEAT_NGRAM_SIZES:
            start_doc = doc_indices[: len(hashes)]
            end_doc = doc_indices[ngram_size - 1 :]
            keys = np.sort(
                (start_doc << (64 - doc_bits) | hashes >> doc_bits)[
                    start_doc == end_doc
                ]
            )
            repeat_doc_indices = (
                keys[1:][keys[1:] == keys[:-1]] >> (64 - doc_bits)
            ).astype(np.int64)
            fractions.append(
                np.bincount(repeat_doc_indices, minlength=len(n_words))
                / np.maximum(n_words, 1)
            )
    return fractions


def _compute_content_features(
    words: TokenizedTexts, byte_counts: np.ndarray
) -> np.ndarray:
    n_words = np.maximum(np.diff(words.offsets), 1)
    stripped = pc.utf8_trim(words.distinct, string.punctuation)
    n_punctuation = pc.subtract(
        pc.binary_length(words.distinct), pc.binary_length(stripped)
    )
    word_masks = (
        pc.utf8_is_upper(stripped),
        pc.utf8_is_title(stripped),
        pc.utf8_is_alpha(stripped),
        pc.equal(stripped, ""),
        pc.greater(n_punctuation, 1),
        pc.and_(pc.utf8_is_alpha(stripped), pc.less(pc.utf8_length(words.distinct), 4)),
    )
    doc_indices = words.owners
    is_adjacent_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(doc_indices, prepend=-1) == 0
    )
    normalized = (
        pc.utf8_lower(stripped).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    buckets = np.fromiter(map(xxh32_intdigest, normalized), np.int64) % _WORD_BUCKETS
    flat_indices = doc_indices * _WORD_BUCKETS + buckets[words.codes]
    bag_of_words = np.bincount(
        flat_indices, minlength=len(n_words) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    return np.column_stack(
        [
            byte_counts
            @ _BYTE_CLASS_MATRIX
            / np.maximum(byte_counts.sum(1, keepdims=True), 1),
            *(
                _compute_word_fraction(
                    mask.to_numpy(zero_copy_only=False)[words.codes], words
                )
                for mask in word_masks
            ),
            np.sqrt(_compute_word_fraction(is_adjacent_repeat, words)),
            *_compute_repeated_ngram_fractions(words),
            bag_of_words / (n_words[:, None] + _WORD_BUCKETS),
        ]
    )


def _compute_features(
    texts: pa.Array, n_chars: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    codec = pa.Codec("zstd", 1)
    buffers = [text.as_buffer() for text in texts]
    byte_counts = np.array(
        [np.bincount(np.frombuffer(b, "u1"), minlength=256) for b in buffers]
    )
    n_bytes = byte_counts.sum(1) + 1
    n_lines = byte_counts[:, ord("\n")] + 1
    page_stats = np.column_stack(
        [
            np.log1p(n_chars),
            np.log(n_lines),
            np.log(n_bytes / n_lines),
            np.log(n_bytes / np.maximum(np.diff(words.offsets), 1)),
            np.array([len(codec.compress(buffer)) for buffer in buffers]) / n_bytes,
        ]
    )
    return _compute_content_features(words, byte_counts), page_stats


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())


def views() -> Column:
    """Build a struct of both feature views from ``text``, ``lang``, ``source`` and ``n_chars``.

    A null source or language is its own category. A null ``n_chars`` falls back to the text length.
    """

    @arrow_udf("struct<content array<float>, metadata array<float>>")
    def extract_features(
        texts: pa.Array, n_chars: pa.Array, sources: pa.Array, langs: pa.Array
    ) -> pa.Array:
        slices = iter_text_slices(texts, _BYTES_AT_ONCE)
        batches = [
            _compute_features(texts[row_slice], n_chars[row_slice].to_numpy())
            for row_slice in slices
        ]
        content, page_stats = map(np.vstack, zip(*batches))
        metadata = np.column_stack([sources.to_numpy(), langs.to_numpy(), page_stats])
        return pa.StructArray.from_arrays(
            [_to_list_array(content), _to_list_array(metadata)], VIEWS
        )

    return extract_features(
        text_or_empty(),
        greatest(coalesce("n_chars", length("text")), lit(0)),
        pmod(xxhash64("source"), lit(_SOURCE_BUCKETS)),
        pmod(xxhash64("lang"), lit(_LANGUAGE_BUCKETS)),
    )


def build_design_matrices(features: pa.StructArray) -> list[np.ndarray]:
    """Build each view's design matrix, intercept column first, from a non-empty ``views`` array."""
    content, metadata = (
        list_array.flatten().to_numpy().reshape(len(features), -1)
        for list_array in features.flatten()
    )
    sources, langs, *page_stats = metadata.T
    piecewise = (
        np.clip((stat[:, None] - knots[:-1]) / np.diff(knots), 0, 1)
        for stat, knots in zip(page_stats, _KNOTS, strict=True)
    )
    # Scale down the source and language indicators so the L2 penalty regularizes them more strongly.
    one_hot = (
        0.1
        * np.c_[
            sources[:, None] == np.arange(_SOURCE_BUCKETS),
            langs[:, None] == np.arange(_LANGUAGE_BUCKETS),
        ]
    )
    intercept = np.ones(len(features))
    return [
        np.column_stack([intercept, content]),
        np.column_stack([intercept, one_hot, *piecewise]),
    ]
