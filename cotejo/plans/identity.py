"""Identity record validation and fuzzy name matching."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, greatest, least

from cotejo.catalog import DATA_TABLES, PERSON, UNKNOWN_BIRTH_DATE, names
from cotejo.functions.labels import sex_label, strict_sex_label
from cotejo.functions.text import normalize_declared_name, fold
from cotejo.functions.values import as_integer
from cotejo.operators.columns import select_once
from cotejo.operators.groups import count_rows_by_key, filter_groups, union_by_name
from cotejo.operators.joins import listed_in, not_listed_in, skew_join, drop_null_keys
from cotejo.operators.similarity import (
    closest_distance,
    bounded_closest_distance,
    edit_distance_join,
    trigram_self_join,
)
from cotejo.sinks.scratch import materialize
from cotejo.sources.delivery import StoredDelivery

# Checksum weights for the eleven digits of a tax id. A valid weighted sum is a multiple of 11.
TAX_ID_WEIGHTS = (5, 4, 3, 2, 7, 6, 5, 4, 3, 2, 1)

_NUMERIC_ATTRIBUTES = ("birth", "document")
_IDENTITY_ATTRIBUTES = ("name", *_NUMERIC_ATTRIBUTES)
_MAX_DIRECT_COMPARISONS = 64


def declared_document() -> Column:
    """Parse the document number on an application form, where it often has dot separators."""
    return as_integer("replace(ndoc_orig, '.', '')")


def known_birth_date(column: str) -> Column:
    """Return the birth date, or null if it is the sentinel for an unknown date."""
    return expr(f"nullif({column}, DATE '{UNKNOWN_BIRTH_DATE}')")


def find_identity_conflicts(identities: DataFrame) -> DataFrame:
    """Find the identity columns with conflicting values across each person's records."""
    compared_cols = [name for name in names(DATA_TABLES["DATOS"]) if name != PERSON]
    return (
        filter_groups(identities, [PERSON], count("*") > 1)
        .selectExpr(
            PERSON, *(f"string({column}) AS {column}" for column in compared_cols)
        )
        .unpivot(PERSON, compared_cols, "column_name", "value")
        .where("value IS NOT NULL")
        .distinct()
        .groupBy(PERSON, "column_name")
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("lowest_value"),
            F.max("value").alias("highest_value"),
        )
        .where("n_values > 1")
    )


def find_invalid_tax_ids(identities: DataFrame) -> DataFrame:
    """Find distinct tax ids that are missing, malformed or do not match the document number."""
    checksum_expr = " + ".join(
        f"{weight} * pmod(cuit div {10**position}, 10)"
        for position, weight in enumerate(reversed(TAX_ID_WEIGHTS))
    )
    problem_expr = f"""CASE
        WHEN cuit IS NULL OR cuit = 0 THEN 'missing'
        WHEN cuit NOT BETWEEN {10**10} AND {10**11 - 1} THEN 'bad_length'
        WHEN pmod({checksum_expr}, 11) <> 0 THEN 'bad_check_digit'
        WHEN ndoc > 0 AND ndoc <> pmod(cuit div 10, {10**8}) THEN 'document_mismatch'
    END"""
    validation_results = identities.selectExpr(
        PERSON, "cuit", "ndoc", f"{problem_expr} AS problem"
    )
    return drop_null_keys(validation_results, "problem").distinct()


def _select_identity_attributes(
    df: DataFrame, name: Column, birth: str, document: Column
) -> DataFrame:
    string_cols = (name, col(birth).cast("string"), document.cast("string"))
    return select_once(df, PERSON, **dict(zip(_IDENTITY_ATTRIBUTES, string_cols)))


def compute_declaration_distances(delivery: StoredDelivery, limit: int) -> DataFrame:
    """Compute edit distances between each identified member's declared and registered attributes.

    ``name_distance``, ``birth_distance`` and ``document_distance`` are each the minimum over the
    member's forms and identity records, and are null if either side has no valid value. Birth date
    and document distances above ``limit`` are capped at ``limit + 1``. Members with few records
    use a direct join. Hot keys, such as placeholder ids, get the same result one attribute at a
    time, and only their names use a tiled pairwise comparison.
    """
    counts = count_rows_by_key(
        {"n_forms": delivery.roster, "n_identities": delivery.identities}, [PERSON]
    )
    hot_keys = materialize(
        counts.where(f"double(n_forms) * n_identities > {_MAX_DIRECT_COMPARISONS}")
    )

    def build_join_inputs(
        key_filter: Callable[..., DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        forms = key_filter(delivery.roster, hot_keys, [PERSON])
        identities = key_filter(delivery.identities, hot_keys, [PERSON])
        return (
            _select_identity_attributes(
                forms, normalize_declared_name(), "fnac_orig", declared_document()
            ),
            _select_identity_attributes(identities, fold("deno"), "fnac", col("ndoc")),
        )

    declared, registered = build_join_inputs(not_listed_in)
    direct_distances = (
        declared.alias("a")
        .join(registered.alias("b"), PERSON)
        .selectExpr(
            PERSON,
            *(
                f"levenshtein(a.{attr}, b.{attr}) AS {attr}"
                for attr in _IDENTITY_ATTRIBUTES
            ),
        )
    )
    hot_inputs = build_join_inputs(listed_in)
    hot_name_distances = closest_distance(*hot_inputs, [PERSON], "name").toDF(
        PERSON, "name"
    )
    unpivoted_inputs = (
        df.unpivot(PERSON, list(_NUMERIC_ATTRIBUTES), "trait", "value")
        for df in hot_inputs
    )
    hot_numeric_distances = bounded_closest_distance(
        *unpivoted_inputs, [PERSON, "trait"], "value", limit
    ).selectExpr(
        PERSON,
        *(
            f"if(trait = '{attr}', distance, NULL) AS {attr}"
            for attr in _NUMERIC_ATTRIBUTES
        ),
    )
    capped_aggs = (
        expr(f"min(if({attr} > {limit}, {limit + 1}, {attr})) AS {attr}_distance")
        for attr in _NUMERIC_ATTRIBUTES
    )
    distances = union_by_name(
        direct_distances, hot_name_distances, hot_numeric_distances, hot_keys
    )
    return distances.groupBy(PERSON).agg(
        F.min("name").alias("name_distance"), *capped_aggs
    )


def _get_named_people(identities: DataFrame) -> DataFrame:
    people = select_once(
        identities, PERSON, birth=known_birth_date("fnac"), name=fold("deno")
    )
    return people.dropna().distinct()


def find_identity_candidates(
    delivery: StoredDelivery, max_distance: int = 2
) -> DataFrame:
    """Find candidate people for each unidentified form by exact birth date and fuzzy name match."""
    forms = (
        delivery.roster.where(f"{PERSON} IS NULL AND qid IS NOT NULL")
        .select(
            "qid",
            known_birth_date("fnac_orig").alias("birth"),
            normalize_declared_name().alias("name"),
        )
        .distinct()
    )
    people = _get_named_people(delivery.identities)
    name_matches = edit_distance_join(forms, people, ["birth"], "name", max_distance)
    candidates = materialize(
        skew_join(forms, name_matches, ["birth", "name"])
        .transform(
            skew_join, people.withColumnRenamed("name", "match"), ["birth", "match"]
        )
        .groupBy("qid", PERSON)
        .agg(F.min("distance").alias("name_distance"))
    )
    counts = candidates.groupBy("qid").agg(count("*").alias("n_candidates"))
    return skew_join(candidates, counts, ["qid"])


def find_likely_duplicates(identities: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Find id pairs with the same birth date and name trigram similarity of at least ``threshold``.

    Names are compared once, however many ids share them; ids are joined to the matches afterwards.
    """
    named_people = _get_named_people(identities).where("length(name) >= 3")
    people = materialize(
        filter_groups(named_people, ["birth"], F.min(PERSON) < F.max(PERSON))
    )
    exact_matches = (
        people.groupBy("birth", "name")
        .count()
        .where("count > 1")
        .selectExpr("birth", "name", "name AS match", "1D AS similarity")
    )
    matches = union_by_name(
        exact_matches, trigram_self_join(people, ["birth"], "name", threshold)
    )
    return (
        skew_join(people.toDF("one", "birth", "name"), matches, ["birth", "name"])
        .transform(
            skew_join, people.toDF("other", "birth", "match"), ["birth", "match"]
        )
        .where("one <> other")
        .groupBy(
            least("one", "other").alias("id_a"), greatest("one", "other").alias("id_b")
        )
        .agg(F.max("similarity").alias("similarity"))
    )


def identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find people with conflicting identity records, who are therefore reported more than once."""
    return find_identity_conflicts(StoredDelivery(spark, folder).identities)


def tax_id_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Find identity records whose tax id is missing, malformed or does not match the document."""
    return find_invalid_tax_ids(StoredDelivery(spark, folder).identities)


def declared_identity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each member's declared name, birth date and document with the registered values."""
    return compute_declaration_distances(
        StoredDelivery(spark, folder), limit=0
    ).selectExpr(
        PERSON,
        "name_distance",
        "birth_distance = 0 AS birth_matches",
        "document_distance = 0 AS document_matches",
    )


def unidentified_name_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate identities for unidentified forms by birth date and fuzzy name match."""
    return find_identity_candidates(StoredDelivery(spark, folder))


def similar_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate identities: id pairs with the same birth date and similar names."""
    return find_likely_duplicates(StoredDelivery(spark, folder).identities)


def sex_code_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count people by sex code and label, showing how many are labelled F only by default."""
    identities = StoredDelivery(spark, folder).identities
    return identities.groupBy(
        col("sexo").alias("code"), sex_label().alias("label")
    ).agg(count_distinct(PERSON).alias("n_people"))


def sex_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find members whose declared and registered sex differ, which suggests a false match."""
    delivery = StoredDelivery(spark, folder)
    declared = delivery.roster.select(PERSON, fold("sexo_origen").alias("declared"))
    registered = delivery.identities.select(
        PERSON, strict_sex_label().alias("registered")
    )
    return (
        declared.where("declared IN ('M', 'F')")
        .distinct()
        .join(registered.distinct(), PERSON)
        .where("declared <> registered")
    )
