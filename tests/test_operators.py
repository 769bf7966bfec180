import random
from collections import Counter
from itertools import combinations, pairwise, product

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from cotejo.operators.components import connected_components
from cotejo.operators.groups import (
    filter_groups,
    keep_first,
    keep_last,
    append_total_row,
)
from cotejo.operators.joins import flag_listed, skew_join
from cotejo.operators.sampling import stratified_sample
from cotejo.operators.similarity import (
    closest_distance,
    bounded_closest_distance,
    edit_distance_join,
    trigram_self_join,
)
from tests.checks import assert_same_rows, executed_plan, make_df


def random_texts(seed, count, alphabet, max_length):
    rng = random.Random(seed)
    return [
        (rng.randrange(3), "".join(rng.choices(alphabet, k=rng.randint(0, max_length))))
        for _ in range(count)
    ]


def brute_force_distances(left, right):
    """Return all distinct (join key, left text, right text, Levenshtein distance) tuples."""
    pairs = [
        (a[0], a[1], b[1]) for a, b in product(set(left), set(right)) if a[0] == b[0]
    ]
    sql = "SELECT unnest(?) AS k, unnest(?) AS a, unnest(?) AS b"
    columns = list(map(list, zip(*pairs)))
    return (
        duckdb.connect()
        .execute(f"SELECT *, levenshtein(a, b) FROM ({sql})", columns)
        .fetchall()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    left = make_df(
        spark, "k bigint, a string", [(1, "x"), (1, "x"), (2, "y"), (None, "z")]
    )
    right = make_df(
        spark, "k bigint, b string", [(1, "p"), (1, "q"), (3, "r"), (None, "s")]
    )
    assert_same_rows(skew_join(left, right, ["k"], how), left.join(right, "k", how))


def test_flag_listed_does_not_duplicate_rows(spark):
    df = make_df(spark, "k bigint", [(1,), (1,), (2,), (None,)])
    flagged_df = flag_listed(
        df, make_df(spark, "k bigint", [(1,), (1,), (None,)]), ["k"], "seen"
    )
    assert_same_rows(flagged_df, [(1, True), (1, True), (2, False), (None, False)])


def test_group_operators(spark):
    data = [(1, 5, None), (1, 6, "b"), (2, 1, "c"), (None, 3, "d"), (None, 2, "e")]
    df = make_df(spark, "k bigint, n bigint, v string", data)
    assert_same_rows(keep_first(df, ["k"], "n"), [data[0], data[2], data[4]])
    assert_same_rows(keep_last(df, ["k"], "n"), [data[1], data[2], data[3]])
    assert_same_rows(filter_groups(df, ["k"], F.sum("n") > 4), data[:2])


def test_total_row_is_appended_even_for_empty_input(spark):
    report_df = make_df(
        spark, "id bigint, area string, n bigint", [(1, "TOTAL", 2), (1, None, 3)]
    )
    per_id_df = append_total_row(
        report_df, "area", ["n"], per=make_df(spark, "id bigint", [(1,), (2,)])
    )
    assert_same_rows(
        per_id_df, [(1, "TOTAL", 2), (1, None, 3), (1, "TOTAL", 5), (2, "TOTAL", 0)]
    )
    assert_same_rows(
        append_total_row(report_df.limit(0), "area", ["n"]), [(None, "TOTAL", 0)]
    )


def group_nodes_by_component(components_df):
    groups = {}
    for node, component in components_df.collect():
        groups.setdefault(component, []).append(node)
    assert all(component in nodes for component, nodes in groups.items())
    return sorted(sorted(nodes) for nodes in groups.values())


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=30))
def test_connected_components_match_reference_on_small_graphs(spark, edges):
    groups = []
    for edge in map(set, edges):
        overlapping_groups = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping_groups)
        ]
    actual = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert group_nodes_by_component(actual) == sorted(map(sorted, groups))


def test_connected_components_merge_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain, star = range(2000), range(10_000, 12_000)
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        (-(2**63), 2**63 - 1),
    ]
    actual = connected_components(
        make_df(spark, "a bigint, b bigint", edges), edges_per_task=500
    )
    assert group_nodes_by_component(actual) == [
        [-(2**63), 2**63 - 1],
        list(chain),
        list(star),
    ]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    left = random_texts(1, 150, "AB", 10)
    right = random_texts(2, 150, "AB", 10)
    input_dfs = (make_df(spark, "k bigint, t string", rows) for rows in (left, right))
    expected = [row for row in brute_force_distances(left, right) if row[3] <= limit]
    assert_same_rows(edit_distance_join(*input_dfs, ["k"], "t", limit), expected)


@pytest.mark.parametrize("threshold", [0.25, 0.6, 1.0])
def test_trigram_join_finds_every_similar_pair_once(spark, threshold):
    texts = random_texts(3, 400, "AB ", 12)
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)} for _, text in texts
    }
    scored_pairs = [
        (key, a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for (key, a), (other_key, b) in combinations(sorted(set(texts)), 2)
        if key == other_key and trigrams[a] and trigrams[b]
    ]
    actual = trigram_self_join(
        make_df(spark, "k bigint, t string", texts), ["k"], "t", threshold
    )
    expected = [row for row in scored_pairs if row[3] >= threshold]
    assert expected
    assert "Broadcast" not in executed_plan(actual)
    assert_same_rows(
        [(k, *sorted(pair), score) for k, *pair, score in actual.collect()], expected
    )


def test_closest_distance_matches_brute_force_across_tiles(spark):
    left = [
        (key, "L" + text)
        for key, text in random_texts(4, 90, "ABCDEFGH", 14)
        if len(text) > 6
    ]
    right = [(key, "R" + text) for key, text in random_texts(5, 60, "ABCDEFGH", 14)]
    left += [(7, "same"), (7, "other"), (8, "alone")]
    right += [(7, "same")]
    min_distances = {}
    for key, *_, distance in brute_force_distances(left, right):
        min_distances[key] = min(distance, min_distances.get(key, distance))
    input_dfs = (make_df(spark, "k bigint, t string", rows) for rows in (left, right))
    assert_same_rows(
        closest_distance(*input_dfs, ["k"], "t", tile_size=2), min_distances.items()
    )


def test_stratified_sample_is_exact_uniform_and_deterministic(spark):
    stratum_expr = "CASE WHEN id = 0 THEN 'one' WHEN id % 3 > 0 THEN 'most' END AS s"
    population_df = spark.range(60_001).selectExpr("id", stratum_expr)
    sample = stratified_sample(population_df, "id", ["s"], 20).collect()
    assert Counter(row[1:] for row in sample) == {
        ("one", 1, 1.0): 1,
        (None, 20_000, 20.0): 1000,
        ("most", 40_000, 20.0): 2000,
    }
    decile_counts = Counter(row.id * 10 // 60_001 for row in sample)
    assert all(240 < decile_counts[decile] < 360 for decile in range(10))
    assert_same_rows(
        stratified_sample(population_df.repartition(7), "id", ["s"], 20), sample
    )
    assert set(
        stratified_sample(population_df, "id", ["s"], 20, seed=1).collect()
    ) != set(sample)


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_bounded_closest_distance_matches_brute_force(spark, limit):
    rng = random.Random(limit)
    left, right = (
        [
            (rng.randrange(300), "".join(rng.choices("123", k=rng.randint(0, 7))))
            for _ in range(500)
        ]
        for _ in range(2)
    )
    expected = {}
    for key, _, _, distance in brute_force_distances(left, right):
        expected[key] = min(distance, expected.get(key, limit + 1))
    input_dfs = (
        make_df(spark, "k bigint, t string", [*rows, (1, None)])
        for rows in (left, right)
    )
    assert_same_rows(
        bounded_closest_distance(*input_dfs, ["k"], "t", limit), expected.items()
    )
