"""Tests for the toxicity classifier. The insults are made-up nonsense words."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotejo.llm.queries import toxicity_scores
from cotejo.llm.toxicity import score_toxicity, train_toxicity
from tests.checks import assert_same_rows, read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

INSULTS = ["blorkhead", "snazzwit", "crudmonger"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        (
            n,
            " ".join(
                [
                    prose(rng, rng.randint(10, 200)),
                    *rng.sample(INSULTS, 2 * (n % 5 == 0)),
                ]
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    labels += [
        (None, 1),
        (1, None),
        (2, 0),
        (3, 1),
        (9001, 0),
        (9002, 0),
        (9005, 0),
        (8000, 1),
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS)
    return train_toxicity(
        docs,
        with_conflicting_columns(table(spark, LABEL_SCHEMA, labels)),
        rows_per_class=200,
    )


def test_model_generalizes_to_unseen_misspellings(spark, model):
    rng = random.Random(1)
    suffixes = [
        "blorkheadz BLORKHED!",
        "snazzzwit snazzwitt",
        "krudmonger, crudmongers",
        "",
        "hi",
    ]
    docs = documents(
        spark, [(n, f"{prose(rng, 40)} {suffix}") for n, suffix in enumerate(suffixes)]
    )
    assert [row.predicted for row in score_toxicity(docs, model).collect()] == [
        1,
        1,
        1,
        0,
        0,
    ]


def test_scores_edge_cases_and_does_not_truncate_long_text(spark, model):
    long_text = prose(random.Random(2), 200_000)
    texts = [*EDGE_CASE_TEXTS, (1, long_text), (2, long_text + " snazzwit" * 5000)]
    scored = score_toxicity(documents(spark, texts), model).collect()
    assert [(row.doc_id, row.predicted) for row in scored] == [
        (n, int(n == 2)) for n, _ in texts
    ]
    assert all(0 <= row.score <= 1 for row in scored)
    assert scored[0].score == scored[1].score == scored[2].score


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from(["", " ", "a", "!", "snazzwit"]) | st.text(), min_size=1)
)
def test_scores_are_independent_of_batching(model, texts):
    unbatched_scores = [model.probabilities(pa.array([text]))[0] for text in texts]
    assert model.probabilities(pa.array(["skipped", *texts])[1:]) == pytest.approx(
        unbatched_scores
    )


def test_handles_empty_training_and_scoring_input(spark):
    untrained_model = train_toxicity(
        documents(spark, []), table(spark, LABEL_SCHEMA, [])
    )
    scored = score_toxicity(documents(spark, EDGE_CASE_TEXTS), untrained_model)
    assert {row.score for row in scored.collect()} == {0.5}
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    scored = {row.doc_id: row for row in toxicity_scores(spark, sample).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 5 == 0)
        for n, row in scored.items()
    )
    labels = read_rows(sample, "labels")
    held_out = [label for label in labels if scored[label["doc_id"]].held_out]
    for toxic, min_recall in ((1, 0.75), (0, 0.95)):
        predictions = [
            scored[row["doc_id"]].predicted for row in held_out if row["toxic"] == toxic
        ]
        assert predictions.count(toxic) >= min_recall * len(predictions)

    for label in held_out:
        label["toxic"] ^= 1
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scored.values())
