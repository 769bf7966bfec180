"""Exact similarity joins on names.

Candidate pairs come from equi-joins on signatures that similar names must share, so a large block
is neither compared pairwise nor processed by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    levenshtein,
    lit,
    sort_array,
)

from cotejo.operators.columns import select_once
from cotejo.operators.groups import union_by_name
from cotejo.operators.joins import expanded_join, skew_join, drop_null_keys
from cotejo.sinks.scratch import materialize

# Keeps floating-point error from making a lower bound one too high.
_EPSILON = 1e-9


def _segment_hash_sql(
    text: str, length: str, index: int, n_segments: int, shift: int = 0
) -> str:
    """Build SQL that hashes segment ``index`` of ``text``, offset by ``shift`` characters.

    Segment boundaries come from splitting ``length`` characters evenly into ``n_segments``.
    """
    start, end = (
        f"({length}) * {bound} div {n_segments}" for bound in (index, index + 1)
    )
    segment_sql = f"substring({text}, int({start}) + {shift + 1}, int({end} - {start}))"
    return f"xxhash64({length}, {index}, {segment_sql})"


def edit_distance_join(
    queries: DataFrame,
    reference: DataFrame,
    block_key: Sequence[str],
    text: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct ``(*block_key, text, match, distance)`` rows within a Levenshtein distance.

    Each reference string is split into ``max_distance + 1`` segments. Any match must contain one
    of them unchanged and near its original position (Li, Deng, Wang and Feng, "Pass-Join",
    VLDB 2011).
    """
    n_segments = max_distance + 1
    offsets = range(-max_distance, max_distance + 1)
    probes = (
        _segment_hash_sql(text, f"_length - ({length_diff})", i, n_segments, shift)
        for length_diff in offsets
        for i in range(n_segments)
        for shift in offsets
        if abs(shift) <= i and abs(length_diff - shift) <= max_distance - i
    )
    segments = (
        _segment_hash_sql(text, "_length", i, n_segments) for i in range(n_segments)
    )

    def explode_segments(df: DataFrame, hashes_sql: str) -> DataFrame:
        texts = drop_null_keys(df.select(*block_key, text), *block_key, text).distinct()
        with_length = texts.withColumn("_length", F.length(text))
        return with_length.selectExpr(
            *block_key, text, f"explode(array({hashes_sql})) AS _piece"
        )

    index = explode_segments(reference, ", ".join(segments)).withColumnRenamed(
        text, "match"
    )
    return (
        expanded_join(
            explode_segments(queries, ", ".join(probes)), index, [*block_key, "_piece"]
        )
        .select(
            *block_key,
            text,
            "match",
            levenshtein(text, "match", max_distance).alias("distance"),
        )
        .where("distance >= 0")
        .distinct()
    )


def _trigrams(text: str) -> Column:
    return expr(
        f"array_distinct(transform(sequence(1, length({text}) - 2), i -> substr({text}, i, 3)))"
    )


def _build_trigram_signatures(
    names: DataFrame, block_key: Sequence[str], text: str
) -> DataFrame:
    """Return each name's numeric ``grams``, rarest first, and a ``summary`` with a 128-bit mask."""
    grams = names.select(*block_key, text, explode(_trigrams(text)).alias("gram"))
    # Normalized names use 37 characters, so there are at most 37**3 = 50,653 trigrams to broadcast.
    ranks = grams.groupBy("gram").agg(
        expr("shiftleft(count(*), 24) + bigint(conv(hex(gram), 16, 10)) AS rank"),
        expr("pmod(hash(gram), 128) AS bit"),
    )
    summary_sql = f"""struct({text} AS name, count(*) AS size,
                         bit_or(if(bit < 64, shiftleft(1L, bit), 0)) AS low,
                         bit_or(if(bit < 64, 0, shiftleft(1L, bit - 64))) AS high) AS summary"""
    return (
        grams.join(broadcast(ranks), "gram")
        .groupBy(*block_key, text)
        .agg(sort_array(collect_list("rank")).alias("grams"), expr(summary_sql))
        .drop(text)
    )


def trigram_self_join(
    df: DataFrame, block_key: Sequence[str], text: str, threshold: float
) -> DataFrame:
    """Return ``(*block_key, text, match, similarity)`` once per pair of distinct, similar names.

    Names must already be normalized. Similarity is the Jaccard index of the trigram sets.
    Candidates are pruned by prefix and positional filtering: two sets that meet the threshold must
    share one of their rarest trigrams, early enough to leave room for the remaining overlap
    (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", WWW 2008).
    The Hamming distance between their bitmasks is also a lower bound on the number of trigrams in
    which they differ.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    bound = threshold - _EPSILON
    names = df.select(*block_key, text).where(f"length({text}) >= 3").distinct()
    signatures = materialize(_build_trigram_signatures(names, block_key, text))

    def explode_prefix(side: str, min_overlap_ratio: float) -> DataFrame:
        prefix_length = (
            f"size(grams) - int(ceil(size(grams) * {min_overlap_ratio}D)) + 1"
        )
        explode_sql = (
            f"posexplode(slice(grams, 1, {prefix_length})) AS ({side}_skipped, gram)"
        )
        return signatures.selectExpr(*block_key, f"summary AS {side}", explode_sql)

    min_overlap = f"(big.size + small.size) * {bound / (1 + bound)}D"
    big = explode_prefix("big", bound)
    small = explode_prefix("small", 2 * bound / (1 + bound))
    candidates = (
        expanded_join(big, small, [*block_key, "gram"])
        .where(
            "small.size < big.size OR (small.size = big.size AND small.name < big.name)"
        )
        .where(
            f"least(big.size - big_skipped, small.size - small_skipped) >= {min_overlap}"
        )
        .where(f"""bit_count(big.low ^ small.low) + bit_count(big.high ^ small.high)
                   <= big.size + small.size - 2 * {min_overlap}""")
        .selectExpr(*block_key, f"big.name AS {text}", "small.name AS match")
        .distinct()
    )
    return (
        select_once(candidates, "*", ours=_trigrams(text), theirs=_trigrams("match"))
        .selectExpr(
            *candidates.columns,
            "size(array_intersect(ours, theirs)) / size(array_union(ours, theirs)) AS similarity",
        )
        .where(col("similarity") >= threshold)
    )


def _tag_texts_by_side(
    left: DataFrame, right: DataFrame, key: Sequence[str], text: str
) -> DataFrame:
    """Return the distinct strings per key, with ``on_left`` and ``on_right`` presence flags."""
    combined = union_by_name(
        left.selectExpr(*key, text, "true AS is_left"),
        right.selectExpr(*key, text, "false AS is_left"),
    )
    return (
        drop_null_keys(combined, *key, text)
        .groupBy(*key, text)
        .agg(
            expr("bool_or(is_left) AS on_left"),
            expr("bool_or(NOT is_left) AS on_right"),
        )
    )


def bounded_closest_distance(
    left: DataFrame, right: DataFrame, key: Sequence[str], text: str, max_distance: int
) -> DataFrame:
    """Compute ``closest_distance`` for short strings, capping the result at ``max_distance + 1``.

    Strings within ``max_distance`` share a variant after at most that many deletions each, and the
    deletion positions (``gaps``) determine the distance (Bocek, Hunt and Stiller, "FastSS", 2007).
    Each variant has a bounded number of gaps, so the cost is linear in the number of strings.
    """
    variants = _tag_texts_by_side(left, right, key, text).withColumns(
        {"gaps": array().cast("array<int>"), "place": lit(0)}
    )
    # Delete from left to right. Number repeated deletions at one position so that gaps form a set.
    positions = (
        f"filter(sequence(0, length({text})), p -> p >= place AND p < length({text}))"
    )
    gap_id = f"place * {max_distance} + size(filter(gaps, gap -> gap div {max_distance} = place))"
    for _ in range(max_distance):
        exploded = variants.withColumn(
            "place", expr(f"explode(array_append({positions}, NULL))")
        )
        variants = exploded.withColumns(
            {
                text: expr(f"coalesce(overlay({text}, '', place + 1, 1), {text})"),
                "gaps": expr(f"nvl2(place, array_append(gaps, {gap_id}), gaps)"),
            }
        )
    distances = "transform(lefts, a -> array_min(transform(rights, b -> size(array_union(a, b)))))"
    return (
        variants.groupBy(*key, text)
        .agg(
            expr("collect_set(if(on_left, gaps, NULL)) AS lefts"),
            expr("collect_set(if(on_right, gaps, NULL)) AS rights"),
        )
        .groupBy(*key)
        .agg(
            expr(f"least(min(array_min({distances})), {max_distance + 1}) AS distance"),
            expr("max(size(lefts)) > 0 AND max(size(rights)) > 0 AS on_both"),
        )
        .where("on_both")
        .drop("on_both")
    )


def closest_distance(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    text: str,
    tile_size: int = 128,
) -> DataFrame:
    """Return the minimum Levenshtein ``distance`` between the left and right strings of each key.

    Only keys with strings on both sides are returned. Keys with an exact match skip the pairwise
    comparison. For the rest, strings are hash-partitioned into tiles of about ``tile_size`` per
    side, and each tile is reduced to its minimum distance.
    """
    texts = _tag_texts_by_side(left, right, key, text)
    grids = texts.groupBy(*key).agg(
        expr("bool_or(on_left AND on_right) AS shared"),
        expr(f"ceil(count_if(on_left) / {tile_size}) AS height"),
        expr(f"ceil(count_if(on_right) / {tile_size}) AS width"),
    )
    tile_ids = f"""if(on_left,
        transform(sequence(0, width - 1), x -> pmod(xxhash64({text}), height) * width + x),
        transform(sequence(0, height - 1), y -> y * width + pmod(xxhash64({text}), width)))"""
    distances = (
        "transform(lefts, a -> array_min(transform(rights, b -> levenshtein(a, b))))"
    )
    min_distances = (
        skew_join(texts, grids.where("NOT shared AND height > 0 AND width > 0"), key)
        .selectExpr(*key, text, "on_left", f"explode({tile_ids}) AS tile")
        .groupBy(*key, "tile")
        .agg(
            expr(f"collect_list(if(on_left, {text}, NULL)) AS lefts"),
            expr(f"collect_list(if(on_left, NULL, {text})) AS rights"),
        )
        .groupBy(*key)
        .agg(expr(f"min(array_min({distances})) AS distance"))
    )
    return min_distances.unionByName(
        grids.where("shared").selectExpr(*key, "0 AS distance")
    )
