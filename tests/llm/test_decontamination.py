import random
import re
from itertools import combinations

import pytest

from cotejo.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from cotejo.llm.queries import benchmark_contamination
from tests.checks import assert_same_rows, get_final_plan, read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    is_native_plan,
    prose,
    table,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_overlap(text, item):
    """Compare all pairs of windows and return the overlap's (start, end) word offsets, or None."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    size = min(13, len(item_words))
    starts = [
        i
        for i in range(len(doc_words) - size + 1)
        for j in range(len(item_words) - size + 1)
        if size >= 8
        and (
            size < 13
            or (doc_words[i], doc_words[i + size - 1])
            == (item_words[j], item_words[j + size - 1])
        )
        and sum(a != b for a, b in zip(doc_words[i : i + size], item_words[j:]))
        <= 3 * size // 13
    ]
    return (min(starts), max(starts) + size) if starts else None


@pytest.mark.parametrize("tuning", [{}, {"sieve_slots": 8, "broadcast_seeds": 0}])
def test_overlaps_match_brute_force(spark, tuning):
    rng = random.Random(0)
    items = [
        (n, prose(rng, size))
        for n, size in enumerate([3, 7, 8, 12, 13, 13, 14, 20, 45])
    ]
    texts = []
    for n in range(400):
        substitution_rate, words = (
            rng.choice([0, 0.1, 0.25, 0.4]),
            rng.choice(items)[1].upper().split(),
        )
        passage = " -\n".join(
            "other" if rng.random() < substitution_rate else word for word in words
        )
        texts.append(
            (n, f"{prose(rng, rng.choice([0, 20]))} {passage} {prose(rng, n % 3)}")
        )
    expected = [
        (doc_id, item_id, *span)
        for doc_id, text in texts
        for item_id, item in items
        if (span := reference_overlap(text, item))
    ]
    assert 100 < len(expected) < 300
    overlaps = find_overlaps(
        documents(spark, texts), table(spark, ITEM_SCHEMA, items), **tuning
    )
    assert_same_rows(overlaps.drop("row_key"), expected)


def test_detects_short_items_with_substitutions_at_any_position(spark):
    # The benchmark items and their variants are synthetic.
    max_substitutions = {8: 1, 9: 2, 10: 2, 11: 2, 12: 2}
    items = {size: [f"w{size}x{i}" for i in range(size)] for size in max_substitutions}
    texts, expected = [], []
    for size, words in items.items():
        texts += [" ".join(words[1:]), " ".join(words[:-1])]
        for substituted in (
            positions for n in range(4) for positions in combinations(range(size), n)
        ):
            padding = ["around"] * (len(texts) % 3 * 4)
            if len(substituted) <= max_substitutions[size]:
                expected.append((len(texts), size, len(padding), len(padding) + size))
            variant = (
                "other" if i in substituted else word for i, word in enumerate(words)
            )
            texts.append(" ".join([*padding, *variant, *padding]))
    docs = documents(spark, list(enumerate(texts)))
    benchmark = table(
        spark, ITEM_SCHEMA, [(size, " ".join(words)) for size, words in items.items()]
    )
    assert_same_rows(find_overlaps(docs, benchmark).drop("row_key"), expected)
    clean_ids = {row.doc_id for row in drop_contaminated(docs, benchmark).collect()}
    assert clean_ids == set(range(len(texts))) - {doc_id for doc_id, *_ in expected}


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapConfig(masks=("1111111",))
    with pytest.raises(ValueError, match="miss substitutions .* of 8 words"):
        OverlapConfig(short_masks=())


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    item, other_item = prose(rng, 30), prose(rng, 30)
    contaminated = [
        (1, f"{prose(rng, 200_000)} {item}"),
        (None, item),
        (9005, item),
        *[(2, other_item)] * 2,
    ]
    items = [(1, item), (1, item), (2, item), (None, other_item), (3, None), (4, "")]
    docs = documents(spark, EDGE_CASE_TEXTS + contaminated)
    benchmark = with_conflicting_columns(table(spark, ITEM_SCHEMA, items))
    assert_same_rows(
        flag_contaminated(docs, benchmark),
        [(n, False, 0) for n, _ in EDGE_CASE_TEXTS]
        + [(n, True, 1 if n == 2 else 2) for n, _ in contaminated],
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark), documents(spark, EDGE_CASE_TEXTS)
    )


def test_long_repetitive_texts_do_not_cause_join_explosion(spark):
    texts = [(1, "again and again " * 10_000)]
    overlaps = find_overlaps(documents(spark, texts), table(spark, ITEM_SCHEMA, texts))
    assert_same_rows(overlaps.drop("row_key"), [(1, 1, 0, 30_000)])


def test_handles_empty_input(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    benchmark = table(spark, ITEM_SCHEMA, [(1, "a b c d e f g h i")])
    assert (
        flag_contaminated(docs, benchmark.limit(0)).where("NOT contaminated").count()
        == 10
    )
    assert flag_contaminated(docs.limit(0), benchmark).collect() == []


def test_flags_contamination_in_sample_corpus(spark, sample):
    def normalize_and_pad(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = [normalize_and_pad(item["text"]) for item in read_rows(sample, "benchmark")]
    texts = {
        doc["doc_id"]: normalize_and_pad(doc["text"])
        for doc in read_rows(sample, "documents")
    }
    counts = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    flagged = benchmark_contamination(spark, sample)
    assert any(counts.values())
    assert_same_rows(
        flagged, [(doc_id, count > 0, count) for doc_id, count in counts.items()]
    )
    assert is_native_plan(get_final_plan(flagged))
