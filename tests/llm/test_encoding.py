import os
import random
from itertools import pairwise
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cotejo.llm import encoding
from cotejo.llm.encoding import Encoder, Vocabulary
from tests.llm.samples import EDGE_CASE_TEXTS, prose


def encode_to_lists(encoder, texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return [
        ids[start:end].tolist()
        for _, ids, offsets in encoder.encode([batch])
        for start, end in pairwise(offsets)
    ]


def test_remembered_words_give_the_ids_of_whole_texts(vocabulary, ids_of):
    encoder = Encoder(vocabulary)
    tricky = st.sampled_from(
        [" ", "\n", "\x0b", "\x85", "\u0301", "'s", "Σ", "<|endoftext|>", "7"]
    )

    @settings(max_examples=300)
    @given(st.lists(st.lists(tricky | st.text(max_size=4)).map("".join), max_size=5))
    def check(texts):
        assert encode_to_lists(encoder, texts) == list(map(ids_of, texts))

    check()


def test_forgetting_words_changes_nothing(vocabulary, ids_of):
    rng = random.Random(0)
    texts = [prose(rng, 300) for _ in range(20)]
    with patch.multiple(encoding, _BYTES_AT_ONCE=3000, _REMEMBERED_BYTES=8000):
        assert encode_to_lists(Encoder(vocabulary), texts) == list(map(ids_of, texts))


def test_a_tokenizer_that_keeps_white_space_gets_whole_texts():
    vocabulary = Vocabulary.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", 50256
    )
    texts = [text or "" for _, text in EDGE_CASE_TEXTS]
    whole = vocabulary.tokenizer().encode_batch(texts, add_special_tokens=False)
    assert encode_to_lists(Encoder(vocabulary), texts) == [
        [*one.ids, 50256] for one in whole
    ]
