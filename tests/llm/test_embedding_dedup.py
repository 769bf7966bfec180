from collections import Counter
from itertools import chain, combinations
from math import inf, nan

import numpy as np
import pytest

from cotejo.llm import embedding_dedup
from cotejo.llm.cores import link_cores
from cotejo.llm.embedding_dedup import find_near_duplicate_vectors
from cotejo.llm.lattice import LatticeHash, build_e8_neighbours, find_nearest_e8
from cotejo.llm.queries import embedding_near_dedup
from tests.checks import assert_same_rows, read_rows
from tests.llm.samples import reference_components, table, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def random_unit_vectors(rng, count, dimensions=64):
    vectors = rng.normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows):
    valid_vectors = {
        n: np.array(vector, np.float32).astype(float)
        for n, (_, vector, label) in enumerate(rows)
        if label is not None
        and any(vector or [])
        and np.isfinite(np.array(vector, float)).all()
    }
    norms = {n: np.linalg.norm(vector) for n, vector in valid_vectors.items()}
    edges = [
        (a, b)
        for a, b in combinations(valid_vectors, 2)
        if rows[a][2] == rows[b][2]
        and len(valid_vectors[a]) == len(valid_vectors[b])
        and valid_vectors[a] @ valid_vectors[b] / (norms[a] * norms[b]) >= 0.98
    ]
    components = reference_components(range(len(rows)), edges)
    degrees = Counter(chain(*edges))
    for n, (vec_id, _, _) in enumerate(rows):
        canonical_id = min(
            {rows[member][0] for member in components[n]} - {None}, default=None
        )
        yield vec_id, degrees[n], canonical_id, vec_id == canonical_id


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = find_nearest_e8(points)
    neighbours = build_e8_neighbours()
    assert len(neighbours) == 240
    assert (nearest.sum(1) % 2 == 0).all() and (np.ptp(nearest % 1, axis=1) == 0).all()
    assert ((points - nearest) @ neighbours.T <= 1 + 1e-12).all()


@pytest.mark.parametrize(
    ("n_vectors", "threshold"),
    [(10**3, 0.9), (10**3, 0.98), (10**10, 0.98), (10**10, 0.999)],
)
def test_recall_at_threshold_holds_across_dataset_sizes(n_vectors, threshold):
    rng = np.random.default_rng(1)
    lsh = LatticeHash.sized(threshold, 0.999, n_vectors)
    vectors = random_unit_vectors(rng, 1000)
    base_cells, near_cells, far_cells = (
        lsh.cells(batch, np.zeros(1000, np.int64))
        for batch in (
            vectors,
            rotate_to_cosine(rng, vectors, threshold),
            random_unit_vectors(rng, 1000),
        )
    )
    assert (base_cells[:, :, None] == near_cells[:, None, :]).any(
        (1, 2)
    ).mean() >= 0.995
    assert (base_cells[:, :, None] == far_cells[:, None, :]).any((1, 2)).mean() <= 0.02


def test_dense_clusters_borderline_pairs_and_edge_cases_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = random_unit_vectors(rng, 100)
    path = [base[:1]]
    for _ in range(30):
        path.append(rotate_to_cosine(rng, path[-1], 0.985))
    cluster = rotate_to_cosine(rng, np.repeat(base[1:2], 200, 0), 0.99)
    vectors = np.vstack(
        [
            base,
            5 * rotate_to_cosine(rng, base, 0.9801),
            rotate_to_cosine(rng, base, 0.9799),
            *path,
            cluster,
            cluster[:50],
        ]
    )
    rows = [
        (int(n), vector.tolist(), 0)
        for n, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, -inf],
        [1.0, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows += [(1000 + n, vector, 0) for n, vector in enumerate(edge_cases * 2)]
    rows += [
        (2000 + n, base[0].tolist(), label) for n, label in enumerate([1, None, None])
    ]
    rows += [(None, [3e38, -0.0], 0), (None, [1.0], 0), (None, None, 0), rows[0]]
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(table(spark, EMBEDDING_SCHEMA, rows)), block_rows=32
    )
    assert_same_rows(actual, brute_force_dedup(rows))


def test_adjacent_cores_and_border_points_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = random_unit_vectors(rng, 1)
    spreads = [(120, 0.9995), (40, 0.9953), (40, 0.9947), (20, 0.98)]
    vectors = np.vstack(
        [
            rotate_to_cosine(rng, np.repeat(centre, count, 0), cosine)
            for centre in (
                base,
                rotate_to_cosine(rng, base, 0.981),
                rotate_to_cosine(rng, base, 0.96),
            )
            for count, cosine in spreads
        ]
    )
    vectors = np.vstack([vectors, vectors[::7], 1e30 * vectors[::11]])
    rows = [(n, vector.tolist(), int(n % 10 == 0)) for n, vector in enumerate(vectors)]
    actual = find_near_duplicate_vectors(
        table(spark, EMBEDDING_SCHEMA, rows), block_rows=32
    )
    assert_same_rows(actual, brute_force_dedup(rows))


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(lsh, rows):
        raise AssertionError("pairs were compared")

    monkeypatch.setattr(embedding_dedup, "_verifier", fail_if_called)
    rng = np.random.default_rng(4)
    cluster = rotate_to_cosine(
        rng, np.repeat(random_unit_vectors(rng, 1), 3000, 0), 0.99999
    )
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(cluster)]
    actual = find_near_duplicate_vectors(table(spark, EMBEDDING_SCHEMA, rows))
    assert_same_rows(actual, [(n, 2999, 0, n == 0) for n in range(3000)])


def test_core_requires_same_label_same_dimension_and_nonzero_centroid(spark):
    rows = [
        (1, 0, "a", [1e-300, 0.0], 2),
        (2, 0, "a", [1e300, 1e298], 3),
        (3, 0, "b", [1.0, 0.0], 1),
        (4, 0, "a", [1.0, 0.0, 0.0], 1),
        (5, 1, "a", [1.0, 0.0], 1),
        (6, 1, "a", [-1.0, 0.0], 1),
    ]
    schema = (
        "node bigint, crowd bigint, label string, vector array<double>, copies bigint"
    )
    actual = link_cores(table(spark, schema, rows), 0.98)
    assert_same_rows(actual, [(1, 1, 3), (2, 1, 2), (3, 3, 0), (4, 4, 0)])


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(
            table(spark, EMBEDDING_SCHEMA, []), label=None
        ).collect()
        == []
    )


def test_sample_embeddings_match_brute_force(spark, sample):
    rows = [tuple(row.values()) for row in read_rows(sample, "embeddings")]
    assert_same_rows(embedding_near_dedup(spark, sample), brute_force_dedup(rows))
