import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from cotejo.llm import quality_views
from cotejo.llm.corpus import read_table
from cotejo.llm.quality import (
    co_train,
    extract_quality_features,
    drop_low_quality,
    score_quality,
)
from tests.checks import assert_same_rows, read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


@settings(max_examples=200)
@given(st.lists(st.text("ab !\n") | st.text(), min_size=1))
def test_features_are_finite_and_independent_of_batching(texts):
    def featurize(batch):
        return np.hstack(
            quality_views._compute_features(
                pa.array(["a", *batch])[1:], np.zeros(len(batch))
            )
        )

    batch_features = featurize(texts)
    assert np.isfinite(batch_features).all()
    assert batch_features == pytest.approx(
        np.vstack([featurize([text]) for text in texts])
    )


def test_drops_low_quality_documents_and_scores_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [
        (n, (prose if n % 4 else junk)(rng, rng.randint(20, 400))) for n in range(400)
    ]
    texts += [*EDGE_CASE_TEXTS, (501, prose(rng, 200_000)), (500, junk(rng, 200_000))]
    labels = [(n, int(n % 4 > 0)) for n in range(80)] + [
        (None, 0),
        (1, None),
        (2, 1),
        (3, 0),
    ]
    docs = documents(spark, texts)
    labels = with_conflicting_columns(table(spark, LABEL_SCHEMA, labels))

    scored = score_quality(docs, labels).collect()
    assert_same_rows(
        [(row.doc_id,) for row in scored], [(doc_id,) for doc_id, _ in texts]
    )
    for row in scored:
        view_scores = sorted([row.content_score, row.metadata_score])
        assert (
            0 <= view_scores[0] <= view_scores[1] <= 1
            and view_scores[0] - 1e-9 <= row.score <= view_scores[1] + 1e-9
        )
        if row.doc_id in range(502):
            assert row.keep == (row.doc_id % 4 > 0)
        if row.doc_id in (9001, 9002, 9003):
            assert not row.keep

    filtered = drop_low_quality(docs, labels)
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.select("doc_id"), [(row.doc_id,) for row in scored if row.keep]
    )


def test_co_training_generalizes_to_unlabelled_low_quality_pattern(spark):
    """Both low-quality patterns have one word per line, but only the all-caps one is labelled."""
    rng = random.Random(1)
    text_factories = (
        lambda: prose(rng, 150),
        lambda: prose(rng, 150).upper().replace(" ", "\n"),
        lambda: f"{prose(rng, 60).upper()} {prose(rng, 90)}".replace(" ", "\n"),
    )
    docs = documents(spark, [(n, text_factories[n % 3]()) for n in range(600)])
    labels = table(
        spark, LABEL_SCHEMA, [(n, 1 - n % 3) for n in range(90) if n % 3 < 2]
    )
    features = extract_quality_features(docs, labels)

    def score_unlabelled_pattern(exchanges):
        scores = co_train(features, exchanges=exchanges).scores(col("views"))
        return (
            features.where("doc_id % 3 = 2")
            .agg(avg(scores["content_score"]))
            .first()[0]
        )

    assert score_unlabelled_pattern(0) > 0.5 > score_unlabelled_pattern(2)


def test_keeps_all_non_blank_texts_when_a_class_is_missing(spark):
    labels = table(spark, LABEL_SCHEMA, [(9004, 0), (9005, 0)])
    scored = score_quality(documents(spark, EDGE_CASE_TEXTS), labels).select(
        "doc_id", "score", "keep"
    )
    assert_same_rows(
        scored, [(n, 0.5, bool((text or "").strip())) for n, text in EDGE_CASE_TEXTS]
    )
    assert (
        score_quality(documents(spark, []), table(spark, LABEL_SCHEMA, [])).collect()
        == []
    )


def test_held_out_accuracy_and_calibration(spark, sample):
    train_labels = read_table(spark, sample, "labels").where("doc_id % 2 = 0")
    docs = read_table(spark, sample, "documents")
    score_by_doc = dict(
        score_quality(docs, train_labels).select("doc_id", "score").collect()
    )
    held_out_labels = [
        label for label in read_rows(sample, "labels") if label["doc_id"] % 2
    ]
    y_true, y_score = np.array(
        [(label["quality"], score_by_doc[label["doc_id"]]) for label in held_out_labels]
    ).T
    assert np.mean((y_score >= 0.5) == y_true) >= 0.97
    assert np.mean((y_score - y_true) ** 2) <= 0.02
