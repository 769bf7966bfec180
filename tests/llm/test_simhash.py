import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from cotejo.llm.queries import simhash_near_dedup
from cotejo.llm.simhash import (
    Ring,
    drop_near_duplicates,
    with_fingerprint_components,
    find_near_duplicates,
)
from tests.checks import assert_same_rows, read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    prose,
    table,
)


def reference_fingerprint(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        format(xxh64_intdigest(shingle.encode(), 42), "064b") for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_components(rows, distance=4):
    """Return (doc_id, fingerprint, component_id) for each (doc_id, unsigned fingerprint) row."""
    fingerprints = {fp for _, fp in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    components = reference_components(fingerprints, edges)
    rows_with_id = [row for row in rows if row[0] is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in rows
    ]


def flip_random_bits(rng, bits, count, positions=range(64)):
    return bits ^ sum(1 << bit for bit in rng.sample(positions, count))


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_pairs_within_distance_share_key_and_pass_chain_filter(distance):
    rng = random.Random(distance)
    ring = Ring(distance)
    for head in {ring.head_for(10**power, 128) for power in range(14)}:
        keys = list(ring.keys(head))
        for _ in range(300):
            diff_bits = flip_random_bits(rng, 0, distance, range(rng.choice([16, 64])))
            assert any(
                not diff_bits & mask
                and all(
                    (diff_bits & ring.chain(start, length)).bit_count()
                    <= ring.budget(length)
                    for length in range(ring.n_segments)
                )
                for start, mask in keys
            )


@pytest.mark.parametrize(
    ("distance", "tuning"),
    [
        (4, {}),
        (4, {"bucket_rows": 0.001, "block_rows": 16}),
        (4, {"crowd_rows": 30}),
        (4, {"crowd_rows": 1}),
        (3, {"crowd_rows": 1}),
    ],
)
def test_components_match_brute_force_for_chains_and_dense_clusters(
    spark, distance, tuning
):
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    for _ in range(600):
        fingerprints.append(
            flip_random_bits(rng, fingerprints[-1], rng.choice([0, 3, 4, 4, 4, 5]))
        )
    cluster_center = rng.getrandbits(64)
    fingerprints += [
        flip_random_bits(rng, cluster_center, 6, range(0, 64, 3)) for _ in range(400)
    ]
    rng.shuffle(fingerprints)
    signed_rows = [(n, fp - (fp >> 63 << 64)) for n, fp in enumerate(fingerprints)]
    df = table(spark, "doc_id bigint, fingerprint bigint", signed_rows)
    actual = with_fingerprint_components(df, distance, **tuning).select(
        "doc_id", "component_id"
    )
    expected = brute_force_components(list(enumerate(fingerprints)), distance)
    assert_same_rows(actual, [(n, component_id) for n, _, component_id in expected])


def test_finds_and_drops_near_duplicates_in_edge_case_documents(spark):
    long_text = prose(random.Random(2), 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        (20, long_text),
        (10, long_text.upper() + " more"),
        (30, "a tie of two shingles"),
    ]
    docs = documents(spark, texts)
    expected = brute_force_components(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in texts]
    )
    actual = find_near_duplicates(docs).collect()
    assert_same_rows(
        [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual], expected
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [9001, None, None, 9004, 9005, 9005, -7, 10, 30]
    assert_same_rows(deduplicated_df.select("doc_id"), zip(expected_ids))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample):
    docs = read_rows(sample, "documents")
    expected = brute_force_components(
        [(doc["doc_id"], reference_fingerprint(doc["text"])) for doc in docs]
    )
    expected_hex = [
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    ]
    assert_same_rows(simhash_near_dedup(spark, sample), expected_hex)
