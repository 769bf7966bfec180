"""Record linkage between declared and registered identities without the person key."""

from collections.abc import Sequence
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from cotejo.catalog import PERSON
from cotejo.functions.labels import strict_sex_label
from cotejo.functions.text import normalize_declared_name, fold
from cotejo.functions.values import as_integer
from cotejo.models.training import (
    held_out,
    predict_probability,
    collapse_to_weighted_examples,
)
from cotejo.operators.columns import select_once
from cotejo.operators.groups import count_rows_by_key, keep_first, union_by_name
from cotejo.operators.joins import (
    expanded_join,
    flag_listed,
    listed_in,
    not_listed_in,
    skew_join,
    drop_null_keys,
)
from cotejo.plans.identity import declared_document, known_birth_date
from cotejo.sinks.scratch import materialize
from cotejo.sources.delivery import StoredDelivery

_MATCH_FIELDS = ("name", "birth", "document", "tax_id", "sex")

# A typo rarely affects both halves of a field.
_FIELD_HALVES = {
    "name": ("split_part(name, ' ', 1)", "split_part(name, ' ', 2)"),
    "birth": ("left(birth, 4)", "right(birth, 5)"),
    "document": ("left(document, 4)", "right(document, 4)"),
}

# Profiles share a block if they match on all parts of one of these keys, or on a document variant
# plus the name or birth date. Matching on any two fields other than sex guarantees a shared block.
_BLOCKING_KEYS = (
    ("name", "birth"),
    ("tax_id",),
    *product(("document",), _FIELD_HALVES["name"]),
    *product(*_FIELD_HALVES.values()),
)

# The document number and all its single-digit deletions. Two numbers share a variant if they differ
# by one substitution, insertion, deletion or adjacent transposition.
_DOCUMENT_VARIANTS_SQL = (
    "transform(sequence(1, length(document) + 1), i -> overlay(document, '', i, 1))"
)

# Above this many registered profiles per block, enumerating pairs shuffles more data than tiling.
_MAX_SMALL_BLOCK_SIZE = 8

_BEST_MATCH_ORDER = "struct(-score, predicted_id)"


def _build_profiles(
    df: DataFrame, side: str, key_cols: Sequence[str], fields: Sequence[Column]
) -> DataFrame:
    """Select distinct ``key_cols`` and ``fields``, adding a hash of the fields named ``side``."""
    string_fields = {
        name: value.cast("string")
        for name, value in zip(_MATCH_FIELDS, fields, strict=True)
    }
    profiles = select_once(df, *key_cols, **string_fields).distinct()
    return materialize(
        profiles.withColumn(side, xxhash64(to_json(struct(*_MATCH_FIELDS))))
    )


def _positive_or_null(number: Column) -> Column:
    return when(number > 0, number)


def _assign_profile_ids(profiles: DataFrame, key_col: str, side: str) -> DataFrame:
    """Pack the match fields into a struct named ``side`` and add a surrogate id for shuffles."""
    profile_id = monotonically_increasing_id().alias(f"{side}_no")
    return materialize(
        profiles.select(profile_id, key_col, struct(*_MATCH_FIELDS).alias(side))
    )


def _assign_blocks(profiles: DataFrame, side: str) -> DataFrame:
    """Return a (profile id, ``block``) row for every block that a profile belongs to."""
    exact_keys_sql = ", ".join(
        " || '|' || ".join([f"'{key_index}'", *parts])
        for key_index, parts in enumerate(_BLOCKING_KEYS)
    )
    fuzzy_keys_sql = ", ".join(
        f"nvl(transform(near, one -> '{field}|' || {field} || '|' || one), array())"
        for field in ("name", "birth")
    )
    id_col = f"{side}_no"
    return (
        profiles.select(id_col, f"{side}.*")
        .withColumn("near", array_distinct(expr(_DOCUMENT_VARIANTS_SQL)))
        .selectExpr(
            id_col, f"explode(concat(array({exact_keys_sql}), {fuzzy_keys_sql})) AS key"
        )
        .where("key IS NOT NULL")
        .selectExpr(id_col, "xxhash64(key) AS block")
    )


def _deduplicate_registered_profiles(people: DataFrame) -> DataFrame:
    """Return one row per ``registered`` profile, with its lowest person id as ``predicted_id``."""
    return people.groupBy("registered", *_MATCH_FIELDS).agg(
        F.min(PERSON).alias("predicted_id")
    )


def _build_small_block_pairs(
    declared: DataFrame, registered: DataFrame, large_blocks: DataFrame
) -> DataFrame:
    """Build candidate pairs from blocks not in ``large_blocks``, deduplicated across blocks."""
    small_block_records = not_listed_in(
        _assign_blocks(registered, "record"), large_blocks, ["block"]
    )
    return (
        expanded_join(_assign_blocks(declared, "form"), small_block_records, ["block"])
        .drop("block")
        .distinct()
        .transform(skew_join, declared, ["form_no"])
        .transform(skew_join, registered, ["record_no"])
    )


def _build_tiled_pairs(
    declared: DataFrame, registered: DataFrame, large_blocks: DataFrame, tile_size: int
) -> DataFrame:
    """Build all pairs in ``large_blocks``, in tiles of about ``tile_size`` profiles per side."""
    left = materialize(
        listed_in(_assign_blocks(declared, "form"), large_blocks, ["block"])
    )
    right = materialize(
        listed_in(_assign_blocks(registered, "record"), large_blocks, ["block"])
    )
    grids = materialize(
        count_rows_by_key({"n_forms": left, "n_records": right}, ["block"])
        .where("n_forms > 0 AND n_records > 0")
        .selectExpr(
            "block",
            f"ceil(n_forms / {tile_size}) AS height",
            f"ceil(n_records / {tile_size}) AS width",
        )
    )

    def assign_tiles(
        block_members: DataFrame,
        profiles: DataFrame,
        side: str,
        salted_axis: str,
        replicated_axis: str,
    ) -> DataFrame:
        block_profiles = expanded_join(
            skew_join(block_members, grids, ["block"]), profiles, [f"{side}_no"]
        )
        return block_profiles.selectExpr(
            *profiles.columns,
            "block",
            f"pmod(xxhash64({side}), {salted_axis}) AS {salted_axis}",
            f"explode(sequence(0, {replicated_axis} - 1)) AS {replicated_axis}",
        )

    return expanded_join(
        assign_tiles(left, declared, "form", "height", "width"),
        assign_tiles(right, registered, "record", "width", "height"),
        ["block", "height", "width"],
    )


def compare_candidates(
    forms: DataFrame, people: DataFrame, tile_size: int = 256
) -> DataFrame:
    """Return the distinct ``agreement`` patterns of each ``declared`` profile with its candidates.

    Candidates with the same pattern get the same score, so only the lowest id, which would win the
    tie-break, is kept as ``predicted_id``. Blocks are compared exhaustively.

    A profile belongs to about thirty blocks, so only its id is shuffled to them and its fields are
    joined back once per pair. Large blocks have too many pairs for that: they are split into tiles
    of about ``tile_size`` per side, whose pairs are aggregated in the task that generates them.
    """
    declared = _assign_profile_ids(
        forms.select("declared", *_MATCH_FIELDS).distinct(), "declared", "form"
    )
    registered = _assign_profile_ids(
        _deduplicate_registered_profiles(people), "predicted_id", "record"
    )
    block_sizes = _assign_blocks(registered, "record").groupBy("block").count()
    large_blocks = materialize(
        block_sizes.where(col("count") > _MAX_SMALL_BLOCK_SIZE).select("block")
    )
    pairs = union_by_name(
        _build_small_block_pairs(declared, registered, large_blocks),
        _build_tiled_pairs(declared, registered, large_blocks, tile_size),
    )
    return materialize(
        pairs.select(
            "declared", "predicted_id", _build_agreement_mask().alias("agreement")
        )
        .groupBy("declared", "agreement")
        .agg(F.min("predicted_id").alias("predicted_id"))
    )


def _build_agreement_conditions() -> list[str]:
    """Build exact-match, fuzzy-match and mismatch predicates per field, plus partial name matches.

    None of a field's predicates is true if the field is null.
    """
    conditions = []
    for field in _MATCH_FIELDS:
        distance = f"levenshtein(form.{field}, record.{field}, 2)"
        conditions += [f"{distance} = 0", f"{distance} > 0", f"{distance} < 0"]
    for position in (1, 2):
        conditions.append(
            f"split_part(form.name, ' ', {position}) = split_part(record.name, ' ', {position})"
        )
    return [*conditions, "startswith(record.name, form.name)"]


def _build_agreement_mask() -> Column:
    """Encode the agreement conditions that a pair satisfies as an integer bitmask."""
    bits = (
        f"if({condition}, {1 << i}, 0)"
        for i, condition in enumerate(_build_agreement_conditions())
    )
    return expr(" + ".join(bits))


def _compute_fallback_score() -> Column:
    """Score a pair when no model can be trained: matches raise the score, mismatches lower it."""
    match_weight_sql = " + ".join(
        f"{weight} * getbit(agreement, {3 * field_index + outcome})"
        for field_index, field in enumerate(_MATCH_FIELDS)
        for outcome, weight in enumerate(
            (0.5, -0.5, 0) if field == "sex" else (2, 1, -2)
        )
    )
    return expr(f"round(1 / (1 + exp(2 - ({match_weight_sql}))), 6)")


def _learn_pattern_scores(
    pairs: DataFrame, training_forms: DataFrame, people: DataFrame
) -> DataFrame:
    """Learn the match probability of each ``agreement`` pattern from ``training_forms``."""
    bits = (
        f"double(getbit(agreement, {i}))"
        for i in range(len(_build_agreement_conditions()))
    )
    features = array_to_vector(expr(f"array({', '.join(bits)})"))
    matches = skew_join(
        people.select(PERSON, "registered"),
        _deduplicate_registered_profiles(people),
        ["registered"],
    )
    examples = (
        skew_join(
            pairs, training_forms.select(PERSON, "declared").distinct(), ["declared"]
        )
        .transform(flag_listed, matches, [PERSON, "predicted_id"], "is_match")
        .withColumn("label", col("is_match").cast("int"))
    )
    train_df = collapse_to_weighted_examples(examples, "agreement").withColumn(
        "features", features
    )
    patterns = pairs.select("agreement").distinct().withColumn("features", features)
    scores = predict_probability(
        train_df, patterns, penalty=0.001, untrained=_compute_fallback_score()
    )
    return materialize(scores.drop("features"))


def candidates(
    forms: DataFrame, people: DataFrame, training_forms: DataFrame | None = None
) -> DataFrame:
    """Return the best candidate's ``predicted_id`` and score for each ``declared`` profile.

    Scores are learned from ``training_forms``. Without any, fixed agreement weights are used.
    """
    pairs = compare_candidates(forms, people)
    scores = _learn_pattern_scores(
        pairs, forms.limit(0) if training_forms is None else training_forms, people
    )
    scored = skew_join(pairs, scores, ["agreement"]).drop("agreement")
    return keep_first(scored, ["declared"], _BEST_MATCH_ORDER)


def link_forms(delivery: StoredDelivery, min_score: float = 0.2) -> DataFrame:
    """Return the best registered match and its score for each held-out or unidentified request.

    Only distinct profiles are compared, so duplicate records add no comparisons. If several ids
    share a profile, the lowest is returned. The match is null if it scores below ``min_score``.
    """
    declared_fields = (
        normalize_declared_name(),
        known_birth_date("fnac_orig"),
        _positive_or_null(declared_document()),
        _positive_or_null(as_integer("replace(cuit_orig, '-', '')")),
        fold("sexo_origen"),
    )
    registered_fields = (
        fold("deno"),
        known_birth_date("fnac"),
        _positive_or_null(col("ndoc")),
        _positive_or_null(col("cuit")),
        strict_sex_label(),
    )
    forms = _build_profiles(
        delivery.roster, "declared", ["qid", PERSON], declared_fields
    )
    people = _build_profiles(
        drop_null_keys(delivery.identities, PERSON),
        "registered",
        [PERSON],
        registered_fields,
    )
    targets = (
        drop_null_keys(forms, "qid")
        .groupBy("qid")
        .agg(F.min(PERSON).alias("known_id"))
        .where(held_out("qid") | col("known_id").isNull())
    )
    training_forms = drop_null_keys(not_listed_in(forms, targets, ["qid"]), PERSON)
    matches = candidates(forms, people, training_forms).where(col("score") >= min_score)
    target_forms = listed_in(forms, targets, ["qid"]).select("qid", "declared")
    predictions = skew_join(target_forms, matches, ["declared"]).drop("declared")
    return targets.join(
        keep_first(predictions, ["qid"], _BEST_MATCH_ORDER), "qid", "left"
    )


def record_linkage_model(spark: SparkSession, folder: str) -> DataFrame:
    """Link roster rows to registered identities using only their declared data."""
    return link_forms(StoredDelivery(spark, folder))
