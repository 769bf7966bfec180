"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from cotejo.llm.markov import build_labelled_samples, train_randomness
from cotejo.llm.queries import secret_scan
from cotejo.llm.secret_scan import find_secrets, redact_secrets
from tests.checks import assert_same_rows, get_final_plan, read_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, is_native_plan, prose, table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    "password",
    "API_KEY",
    "Token",
    "to\u212aen",
    "secret",
    "=",
    ": ",
    " = '",
    '"',
    " ",
    "\n",
    "😀",
    "\ufeff",
    "é",
    "AKIA",
    "MADEUP234567",
    *["0123456789abcdef"] * 2,
    "short",
    "token=",
]


def reference_spans(text):
    matches = sorted(
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return tuple((kind, start, end) for start, _, kind, end in matches)


def reference_redaction(text, spans):
    parts, max_end = [], 0
    for _, start, end in spans:
        if start >= max_end:
            parts.append(text[max_end:start] + "[SECRET]")
        max_end = max(max_end, end)
    return text and "".join(parts) + text[max_end:]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    return train_randomness(
        build_labelled_samples(
            documents(spark, [(1, prose(rng, 5000)), *EDGE_CASE_TEXTS])
        )
    )


def test_spans_and_redaction_match_reference_implementation(spark, model):
    rng = random.Random(1)
    texts = [(n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(400)]
    texts += [*EDGE_CASE_TEXTS, (500, "é token=madeup12345 " * 20_000)]
    texts += [(501, "token=secret: madeup12345"), (502, "a" * 300_000)]
    docs = documents(spark, texts)
    scanned = find_secrets(docs, model).collect()
    redacted = redact_secrets(docs, model)
    assert redacted.columns == docs.columns
    assert {span.kind for row in scanned for span in row.spans} >= {
        "assign",
        "access",
        "hex",
    }
    for (doc_id, text), row, redacted_row in zip(
        texts, scanned, redacted.collect(), strict=True
    ):
        assert row.doc_id == redacted_row.doc_id == doc_id
        assert tuple(
            span for span in row.spans if span.kind != "random"
        ) == reference_spans(text)
        assert redacted_row.text == reference_redaction(text, row.spans)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters,
        string.ascii_uppercase,
        string.ascii_lowercase,
        "abcdef",
    ]
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=28))
        for alphabet in alphabets
        for _ in range(50)
    ]
    identifiers = """getUserAccountBalance MAX_CONNECTION_POOL_SIZE internationalization 4111111111111111
        AbstractSingletonProxyFactoryBean src/main/resources/application x86_64-unknown-linux-gnu
        state-of-the-art-performance XMLHttpRequestUpload convert_utf8_to_utf16 2024-01-31-release
        Donaudampfschifffahrtsgesellschaft ------------------------- test_sha256_checksum""".split()
    docs = documents(
        spark,
        [
            (n, f"see {candidate}, then")
            for n, candidate in enumerate(keys + identifiers)
        ],
    )
    spans_per_doc = [row.spans for row in find_secrets(docs, model).collect()]
    assert sum(
        spans == [("random", 4, 32)] for spans in spans_per_doc[: len(keys)]
    ) >= 0.95 * len(keys)
    assert [
        name for name, spans in zip(identifiers, spans_per_doc[len(keys) :]) if spans
    ] == []


def test_model_learns_from_supplied_labels(spark):
    rows = [*[("abababab", True), ("aabbaabb", False)] * 50, (None, True), ("", False)]
    rows += [("ab", None)]
    model = train_randomness(table(spark, "sample string, is_random boolean", rows))
    ratios = [model.log_likelihood_ratio(lit(value)) for value in ("ababab", "aaabbb")]
    alternating_score, repeated_score = spark.range(1).select(*ratios).first()
    assert alternating_score > 0 > repeated_score


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        find_secrets(docs, train_randomness(build_labelled_samples(docs))).collect()
        == []
    )


def test_sample_corpus_contains_only_known_secret_patterns(spark, sample):
    expected = []
    for doc in read_rows(sample, "documents"):
        spans = reference_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind, *_ in RULES)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, serialized_spans))
    scanned = secret_scan(spark, sample)
    assert_same_rows(scanned, expected)
    assert is_native_plan(get_final_plan(scanned)) and "Exchange" not in get_final_plan(
        scanned
    )
