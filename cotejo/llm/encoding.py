"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from cotejo.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    split_words,
    iter_text_slices,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
_BYTES_AT_ONCE = 2 << 20
_WORDS_PER_CALL = 200
_REMEMBERED_BYTES = 44 << 20
_MAX_DEFINITION_CHARACTERS = 64 << 20
_PROBE_TEXT = " One  two,\tthree's\n\n4 5\r\nété\x0b(six)\x0cof the end. "


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str | None = None, end_id: int = 1) -> "Vocabulary":
        """Read a tokenizer file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE))
        return cls(file.read_text(encoding="utf-8"), end_id)

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def narrowest_type(self) -> np.dtype:
        """Return little-endian uint16 if every token id fits, otherwise uint32."""
        max_id = max(self.end_id, *self.tokenizer().get_vocab().values())
        return np.dtype("<u2") if max_id < 1 << 16 else TOKEN_ID_DTYPE

    def encoder_per_worker(
        self, spark: SparkSession, id_type: np.dtype
    ) -> Callable[[], "Encoder"]:
        """Return a getter for the Python worker's encoder, so tasks reuse its word cache."""
        if len(self.definition) > _MAX_DEFINITION_CHARACTERS:
            raise ValueError("the tokenizer is too large to broadcast")
        broadcast = spark.sparkContext.broadcast({"vocabulary": astuple(self)})

        def get_encoder() -> Encoder:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(
                    Vocabulary(*broadcast.value["vocabulary"]), id_type
                )
            return broadcast.value["encoder"]

        return get_encoder


class Encoder:
    """Encodes whole documents, adding no special tokens except a trailing end-of-document id.

    If the tokenizer encodes words independently of their context and surrounding whitespace, each
    distinct word is encoded once and cached. This produces the same ids several times faster.
    """

    def __init__(self, vocabulary: Vocabulary, id_type: np.dtype = TOKEN_ID_DTYPE):
        self._tokenizer = vocabulary.tokenizer()
        self._end_id = vocabulary.end_id
        self._id_type = id_type
        self._by_word = self._ids(_PROBE_TEXT) == list(
            chain(*map(self._ids, _PROBE_TEXT.split()))
        )
        self._forget()

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield doc ids, flattened token ids and offsets per bounded ``(doc_id, text)`` chunk."""
        encode = self._encode_words if self._by_word else self._encode_texts
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], _BYTES_AT_ONCE):
                ids, offsets = encode(batch["text"][chunk])
                terminated_ids = np.insert(ids, offsets[1:], self._end_id)
                yield batch["doc_id"][chunk], terminated_ids, offsets + np.arange(
                    len(offsets)
                )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self._ids(text), self._id_type) for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(tokens) for tokens in ids])
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        cache_indices = self._look_up(words.distinct)[words.codes]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        return (
            self._known_ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _forget(self) -> None:
        self._known = pa.array([""], pa.large_string())
        self._known_ids = np.empty(0, self._id_type)
        self._offsets = np.zeros(2, np.int64)
        # Sorted word hashes and their cache indices. A trailing sentinel keeps searches in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        if self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        words = words.cast(pa.large_string())
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)
        hash_order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[hash_order])
        cache_indices = np.empty(len(words), np.int32)
        cache_indices[hash_order] = self._places[slots]
        is_miss = pc.not_equal(self._known.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        misses = hash_order[is_miss[hash_order]]
        slots = slots[is_miss[hash_order]]
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, slots, hashes[misses])
        self._places = np.insert(self._places, slots, cache_indices[misses])
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        ids = [self._known_ids]
        lengths = [np.empty(0, int)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self._id_type))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            )
        self._known = pa.concat_arrays([self._known, words])
        self._known_ids = np.concatenate(ids)
        self._offsets = np.r_[
            self._offsets, self._offsets[-1] + np.concatenate(lengths).cumsum()
        ]
        # Arrow's memory pool would otherwise retain every previous copy of the word array.
        pa.default_memory_pool().release_unused()
