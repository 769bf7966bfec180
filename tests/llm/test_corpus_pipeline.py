"""Tests for the corpus pipeline. The documents and the credential are synthetic."""

import random
from collections import defaultdict

import numpy as np

import corpus_pipeline
from cotejo.llm.packing import explode_pieces
from cotejo.sinks.scratch import materialize
from tests.checks import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, junk, prose, table


def write_inputs(spark, input_dir, texts, labels=(), items=()):
    documents(spark, texts).write.parquet(f"{input_dir}/documents.parquet")
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", items).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_pipeline_applies_all_stages(spark, tmp_path, ids_of):
    rng = random.Random(0)
    clean_texts = {n: prose(rng, rng.randint(50, 1500)) for n in range(60)} | {
        60: prose(rng, 30_000)
    }
    benchmark_item = prose(rng, 25)
    prefix = prose(rng, 300)
    texts = [
        *clean_texts.items(),
        *((n, junk(rng, 200)) for n in range(100, 130)),
        (200, clean_texts[1]),
        (201, clean_texts[60] + " and a little more"),
        (2, clean_texts[2]),
        (300, f"{prose(rng, 100)} {benchmark_item} {prose(rng, 100)}"),
        (400, f"{prefix} password=madeup12345"),
    ]
    labels = [(n, int(n < 100)) for n in (*range(30), *range(100, 120))]
    input_dir = write_inputs(spark, tmp_path, texts, labels, [(1, benchmark_item)])

    ids_by_doc = defaultdict(list)
    for piece in (
        explode_pieces(corpus_pipeline.run(spark, input_dir)).orderBy("start").collect()
    ):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == {
        n: ids_of(text)
        for n, text in (clean_texts | {400: f"{prefix} [SECRET]"}).items()
    }


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    input_dir = write_inputs(spark, tmp_path, [])
    docs = documents(spark, EDGE_CASE_TEXTS)
    results = (stage(spark, docs, input_dir) for _, stage in corpus_pipeline.STAGES)
    *filtered, packed = map(materialize, results)
    assert all(df.dtypes == docs.dtypes for df in filtered)
    assert [df.count() for df in filtered] == [7, 7, 10, 10]
    assert_same_rows(filtered[-1].select("doc_id", "text"), EDGE_CASE_TEXTS)
    assert explode_pieces(packed).count() == 10


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).collect() == []
