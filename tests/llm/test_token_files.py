import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from cotejo.llm.queries import token_files
from cotejo.llm.token_files import read_token_files, write_token_files
from tests.checks import assert_same_rows, read_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose


def test_round_trip_across_multiple_shards(spark, vocabulary, ids_of, tmp_path):
    rng = random.Random(1)
    texts = [(n, prose(rng, rng.randint(1, 200))) for n in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        (500, prose(rng, 30_000)),
        *[(77, "one row many times")] * 150,
    ]
    rng.shuffle(texts)
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, texts), vocabulary, str(output_dir), shard_text_bytes=80_000
    )

    stored_docs = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda doc: doc.start
    )
    actual = [(doc.doc_id, tuple(np.frombuffer(doc.ids, "<u4"))) for doc in stored_docs]
    assert_same_rows(actual, [(doc_id, tuple(ids_of(text))) for doc_id, text in texts])
    doc_ids = [doc.doc_id for doc in stored_docs]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [doc.start for doc in stored_docs] == [
        0,
        *np.cumsum([doc.n_tokens for doc in stored_docs[:-1]]),
    ]

    shards = pq.read_table(output_dir / "manifest").sort_by("shard").to_pylist()
    shard_tokens = [
        np.memmap(output_dir / f"{shard['name']}.bin", "<u2", "r") for shard in shards
    ]
    assert len(shards) > 2
    assert [shard["base"] for shard in shards] == [
        0,
        *np.cumsum(list(map(len, shard_tokens[:-1]))),
    ]
    assert np.concatenate(shard_tokens).tolist() == [
        token_id for _, token_ids in actual for token_id in token_ids
    ]
    for shard, token_ids in zip(shards, shard_tokens):
        assert np.fromfile(output_dir / f"{shard['name']}.idx", "<u8")[-1] == len(
            token_ids
        )


def test_handles_32_bit_ids_orphan_shards_and_corruption(spark, vocabulary, tmp_path):
    docs = documents(spark, [(1, "")])
    uint32_vocabulary = replace(vocabulary, end_id=70_000)
    (tmp_path / "shard-000000-of-a-lost-attempt.bin").write_bytes(b"\x05\x00")
    write_token_files(docs, uint32_vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == [
        (1, 0, 1, b"\x70\x11\x01\x00")
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, uint32_vocabulary, str(tmp_path))

    for file in tmp_path.glob("*.bin"):
        file.write_bytes(bytes(8))
    with pytest.raises(Exception, match="not as long as the manifest says"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_corpus(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_corpus_matches_reference(spark, sample, ids_of):
    expected, offset = [], 0
    for doc in sorted(read_rows(sample, "documents"), key=lambda doc: doc["doc_id"]):
        token_ids = ids_of(doc["text"])
        expected.append(
            (
                doc["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
            )
        )
        offset += len(token_ids)
    assert_same_rows(token_files(spark, sample), expected)
