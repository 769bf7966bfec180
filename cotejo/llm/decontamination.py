"""Detect benchmark passages in training text using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes only the words at a mask's 1 positions, so it tolerates substitutions at the 0s.
Benchmark and training seeds are joined, and the words around every hit are compared. Only built-in
Spark functions are used, and the texts are never shuffled.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cotejo.llm.corpus import row_key, text_or_empty, drop_rows_by_key
from cotejo.operators.joins import expanded_join
from cotejo.sinks.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
# The three bits that a seed sets in its Bloom filter slot.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(seed >>> {shift} & 63))" for shift in (0, 6, 12)
)


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds and seed masks for overlap detection.

    Two texts overlap when ``window`` consecutive words of each have the same first and last word
    and differ in at most ``substitutions`` positions. A shorter benchmark item must appear in full,
    with proportionally fewer substitutions at any position. Items under ``min_words`` are too short
    to indicate contamination. Short items are also seeded with ``short_masks``. At least one seed
    must match for every allowed set of substitutions, which is validated for each length.
    """

    window: int = 13
    substitutions: int = 3
    min_words: int = 8
    masks: tuple[str, ...] = (
        "1101111",
        "11110101",
        "111010011",
        "1100010111",
        "11001100011",
    )
    short_masks: tuple[str, ...] = (
        "10111011",
        "100011111",
        "101111001",
        "110100111",
        "111001101",
    )

    def __post_init__(self):
        if not min(map(len, self.masks)) <= self.min_words <= self.window <= 32:
            raise ValueError("need the shortest mask <= min_words <= window <= 32")
        self._check(self.masks, self.window, range(1, self.window - 1))
        for n_words in range(self.min_words, self.window):
            self._check(self.all_masks, n_words, range(n_words))

    def _check(
        self, masks: tuple[str, ...], n_words: int, substitutable: range
    ) -> None:
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in masks
            for shift in range(n_words - len(mask) + 1)
        ]
        for positions in combinations(
            substitutable, n_words * self.substitutions // self.window
        ):
            if not any(placement.isdisjoint(positions) for placement in placements):
                raise ValueError(
                    f"the masks miss substitutions at {positions} of {n_words} words"
                )

    @property
    def all_masks(self) -> tuple[str, ...]:
        return (*self.masks, *self.short_masks)

    @property
    def lead(self) -> int:
        """The maximum number of words by which a window can start before a seed hit."""
        return self.window - min(map(len, self.all_masks))


def _hash_words() -> Column:
    words = regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word)).alias("words")


def _generate_seeds(texts: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Generate a ``seed`` row for each ``position`` in ``words`` and each mask that fits there."""
    hashes = (
        f"CASE WHEN position + {len(mask)} <= size(words) THEN xxhash64({mask_index}, "
        + ", ".join(
            f"words[position + {offset}]"
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        + ") END"
        for mask_index, mask in enumerate(masks)
    )
    return (
        texts.withColumn("position", explode(sequence(lit(0), size("words"))))
        .withColumn("seed", explode(array(*map(expr, hashes))))
        .where("seed IS NOT NULL")
    )


def _get_context_words(config: OverlapConfig) -> Column:
    """Return ``lead`` words before the position (null-padded) and up to ``window`` from it."""
    n_preceding = f"least(position, {config.lead})"
    return expr(f"""concat(
        array_repeat(bigint(NULL), {config.lead} - {n_preceding}),
        slice(words, position - {n_preceding} + 1, {n_preceding} + {config.window}))""")


def _verify_hits(hits: DataFrame, config: OverlapConfig) -> DataFrame:
    """Keep the seed hits that fall within an overlap, adding its ``first_word`` and ``end_word``."""
    # If unrolled, this would be inlined in the seed loop, making it too large for the JVM to compile.
    match_bits_sql = """aggregate(
        transform(found, (word, i) -> if(word = get(expected, i), shiftleft(1L, i), 0L)),
        0L, (bits, bit) -> bits | bit)"""
    window_mask = (1 << config.window) - 1
    endpoint_mask = 1 | 1 << (config.window - 1)
    window_starts = ", ".join(
        f"CASE WHEN ~agreement & {endpoint_mask << shift}L = 0 AND "
        f"bit_count(~agreement & {window_mask << shift}L) <= {config.substitutions} "
        f"THEN position - {config.lead - shift} END"
        for shift in range(config.lead + 1)
    )
    # A word beyond either end of the text is missing, not substituted.
    short_item_start = f"""CASE WHEN position >= short.position
        AND size(found) >= {config.lead} - short.position + short.words
        AND short.words - bit_count(agreement)
            <= short.words * {config.substitutions} div {config.window}
        THEN position - short.position END"""
    return (
        hits.withColumn("agreement", expr(match_bits_sql))
        .withColumn(
            "first_word", explode(expr(f"array({window_starts}, {short_item_start})"))
        )
        .where("first_word IS NOT NULL")
        .withColumn("end_word", expr(f"first_word + nvl(short.words, {config.window})"))
    )


def _build_benchmark_seeds(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each item's deduplicated seeds, with their context words as ``expected``."""
    is_short = size("words").between(config.min_words, config.window - 1)
    items = benchmark.select("item_id", _hash_words()).distinct()
    return (
        _generate_seeds(items.where(~is_short), config.masks)
        .unionByName(_generate_seeds(items.where(is_short), config.all_masks))
        .select(
            "seed",
            "item_id",
            when(is_short, struct("position", size("words").alias("words"))).alias(
                "short"
            ),
            _get_context_words(config).alias("expected"),
        )
        .distinct()
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    *,
    sieve_slots: int = 1 << 22,
    broadcast_seeds: int = 200_000,
) -> DataFrame:
    """Return one row per overlapping ``(doc_id, text)`` document and ``(item_id, text)`` item.

    Each row has ``doc_id``, ``row_key``, ``item_id``, and the document span from ``first_word`` to
    ``end_word`` (exclusive) that covers all of the pair's overlaps. Words are case-insensitive runs
    of letters and digits, so whitespace and punctuation are ignored.

    Training seeds are prefiltered by a broadcast Bloom filter of at most ``sieve_slots`` 64-bit
    words, regardless of benchmark size. The few that remain are joined to the benchmark seeds, by a
    broadcast join if those number at most ``broadcast_seeds``, and otherwise by a shuffle join that
    splits hot keys.

    Null and empty texts never match, and all others are scanned in full. Null ids are reported as
    null, duplicate rows on either side count once, and other columns are ignored. If either input
    is empty, the result is empty.
    """
    benchmark_seeds = materialize(_build_benchmark_seeds(benchmark, config))
    n_seeds, n_short = benchmark_seeds.agg(count("*"), count("short")).first()
    masks = config.all_masks if n_short else config.masks
    slot_sql = f"(seed >>> 18) % {sieve_slots}"
    bloom_filter = benchmark_seeds.groupBy(expr(slot_sql).alias("slot")).agg(
        expr(f"bit_or({_BLOOM_MASK_SQL}) AS bits")
    )
    might_contain = expr(f"{slot_sql} = slot AND ~bits & ({_BLOOM_MASK_SQL}) = 0")
    candidates = (
        _generate_seeds(docs.select("doc_id", row_key(), _hash_words()), masks)
        .join(broadcast(bloom_filter), might_contain, "left_semi")
        .select(
            "doc_id",
            "row_key",
            "position",
            "seed",
            _get_context_words(config).alias("found"),
        )
    )
    if n_seeds <= broadcast_seeds:
        hits = candidates.join(broadcast(benchmark_seeds), "seed")
    else:
        hits = expanded_join(candidates, benchmark_seeds, ["seed"])
    return (
        _verify_hits(hits, config)
        .groupBy("doc_id", "row_key", "item_id")
        .agg(
            F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and overlapping item count ``n_items``.

    Edge cases are handled as in ``find_overlaps``, except that duplicate rows are preserved.
    """
    overlaps = find_overlaps(docs, benchmark, config)
    counts = overlaps.groupBy("row_key").agg(count("*").alias("n_items"))
    return expanded_join(
        docs.select("doc_id", row_key()), counts, ["row_key"], "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows matched by ``find_overlaps``, preserving all columns."""
    # Use a single item id so that a template shared by thousands of items is matched only once.
    pooled = benchmark.withColumn("item_id", lit(0))
    return drop_rows_by_key(
        docs, materialize(find_overlaps(docs, pooled, config).select("row_key"))
    )
