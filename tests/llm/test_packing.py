import random
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cotejo.llm.packing import pack_first_fit, pack_sequences
from cotejo.llm.queries import sequence_packing
from tests.checks import assert_same_rows, read_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose


@settings(max_examples=200)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_tree_based_first_fit_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*pack_first_fit(lengths, 20))) == expected


def test_every_token_is_packed_exactly_once(spark, vocabulary, ids_of):
    rng = random.Random(1)
    texts = [(n, prose(rng, rng.randint(1, 40))) for n in range(400)]
    texts += [*EDGE_CASE_TEXTS, (500, prose(rng, 30_000))]
    packed = pack_sequences(
        documents(spark, texts), vocabulary, 100, pad_id=7, group_tokens=9000
    )
    sequences = packed.collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)

    actual = []
    for _, n_tokens, token_bytes, pieces in sequences:
        ids, position = np.frombuffer(token_bytes, "<u4").tolist(), 0
        for doc_id, start, length, doc_tokens, offset in pieces:
            assert offset == position
            position += length
            actual.append((doc_id, start, doc_tokens, tuple(ids[offset:position])))
        assert position == n_tokens <= 100
        assert ids[position:] == (
            [] if position.bit_count() == 1 else [7] * (100 - position)
        )
        assert pieces == sorted(pieces, key=lambda piece: -piece.length)
    tokenized_docs = [(doc_id, ids_of(text)) for doc_id, text in texts]
    assert_same_rows(
        actual,
        [
            (doc_id, start, len(ids), tuple(ids[start : start + 100]))
            for doc_id, ids in tokenized_docs
            for start in range(0, len(ids), 100)
        ],
    )


def test_packing_is_independent_of_partitioning(spark, vocabulary):
    rng = random.Random(2)
    docs = documents(spark, [(n, prose(rng, rng.randint(1, 9))) for n in range(200)])
    single_partition, multi_partition = (
        pack_sequences(docs.repartition(n), vocabulary, 32).collect() for n in (1, 3)
    )
    assert single_partition == multi_partition


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert pack_sequences(documents(spark, []), vocabulary).collect() == []


def test_sample_corpus_packs_with_little_padding(spark, sample, ids_of):
    ids_by_doc = {
        doc["doc_id"]: ids_of(doc["text"]) for doc in read_rows(sample, "documents")
    }
    pieces = sequence_packing(spark, sample).collect()
    tokens_per_sequence = Counter()
    for piece in pieces:
        expected_ids = ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert max(tokens_per_sequence.values()) <= 2048
    assert (
        tokens_per_sequence.total()
        == sum(map(len, ids_by_doc.values()))
        > 0.99 * 2048 * len(tokens_per_sequence)
    )
