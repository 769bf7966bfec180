"""Counts of roster members in each registry.

Every report joins the roster to ``build_presence_flags``, which returns one row per person. The
join does not fan out, so counts are exact without ``COUNT(DISTINCT)``. A job with several reports
materializes the flags once and passes them to each report as ``listed``.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag, lead, lit

from cotejo.catalog import EMPLOYMENT_TABLE, PENSIONS_TABLE, PERSON
from cotejo.functions.labels import explode_literals, sex_label, strict_sex_label
from cotejo.functions.text import fold
from cotejo.functions.values import period_to_month_index, format_period
from cotejo.operators.groups import TOTAL, sums, append_total_row
from cotejo.operators.joins import skew_join, drop_null_keys
from cotejo.plans.income import payments
from cotejo.sources.delivery import Delivery, StoredDelivery

# Maps each coverage report column to its registry table, in report order.
REGISTRIES = {
    "pnc": "PNC",
    "jub_pen": PENSIONS_TABLE,
    "empleo_dep": EMPLOYMENT_TABLE,
    "asig_fam": "ASIGNACIONES",
    "fallecidos": "FALLECIDOS",
    "juridicas": "PERSONAS_JURIDICAS",
    "rubps": "RUBPS",
}
OTHER_REGISTRIES = {
    "datos": "DATOS",
    "inmuebles": "INMUEBLES",
    "automotores": "PADRON_AUTOMOTORES",
}
COUNTS = ("efectores", *REGISTRIES)

AREA = ("provincia", "localidad")


def build_presence_flags(
    delivery: Delivery, registries: Mapping[str, str] = REGISTRIES
) -> DataFrame:
    """Return one row per person found in any registry, with a boolean flag per registry."""
    flags = (
        F.expr(f"bool_or(tabla = '{table}') AS {flag}")
        for flag, table in registries.items()
    )
    listings = drop_null_keys(delivery.listings(registries.values()), PERSON)
    return listings.groupBy(*delivery.person).agg(*flags)


def build_member_presence_flags(
    delivery: Delivery, registries: Mapping[str, str] = REGISTRIES
) -> DataFrame:
    """Return one row per roster member, with a boolean flag per registry."""
    flags = build_presence_flags(delivery, {**registries, "on_roster": "B00"})
    return flags.where("on_roster").drop("on_roster")


def get_roster_areas(delivery: Delivery) -> DataFrame:
    """Return each form's person key, province of activity and locality of residence."""
    return delivery.roster.selectExpr(
        *delivery.person, "prov_actividad AS provincia", "localidad"
    )


def get_member_provinces(delivery: Delivery) -> DataFrame:
    """Return the distinct provinces of each member."""
    return (
        drop_null_keys(get_roster_areas(delivery), PERSON).drop("localidad").distinct()
    )


def _with_presence_flags(
    people: DataFrame, delivery: Delivery, listed: DataFrame | None
) -> DataFrame:
    flags = build_presence_flags(delivery) if listed is None else listed
    return skew_join(people, flags, delivery.person, "left")


def count_coverage(
    delivery: Delivery,
    person_groups: DataFrame,
    group_cols: Sequence[str],
    listed: DataFrame | None = None,
) -> DataFrame:
    """Count the distinct people in each group of ``person_groups``, overall and per registry."""
    people = person_groups.select(*delivery.person, *group_cols).distinct()
    return (
        _with_presence_flags(people, delivery, listed)
        .groupBy(*delivery.scope, *group_cols)
        .agg(
            count(PERSON).alias("efectores"),
            *(count_if(flag).alias(flag) for flag in REGISTRIES),
        )
    )


def _areas_with_sex(delivery: Delivery) -> DataFrame:
    sex_codes = delivery.identities.select(*delivery.person, "sexo").distinct()
    return skew_join(get_roster_areas(delivery), sex_codes, delivery.person, "left")


def _count_area_coverage(
    delivery: Delivery, listed: DataFrame | None = None
) -> DataFrame:
    return count_coverage(delivery, _areas_with_sex(delivery), [*AREA, "sexo"], listed)


def compute_coverage_by_area(
    delivery: Delivery, *, raw_sex: bool = False, listed: DataFrame | None = None
) -> DataFrame:
    """Compute coverage by province, locality and sex code, with a TOTAL row summing the groups.

    Unless ``raw_sex`` is set, codes are mapped to M or F after aggregation, so a label can repeat.
    """
    coverage = _count_area_coverage(delivery, listed)
    if not raw_sex:
        coverage = coverage.withColumn("sexo", sex_label())
    return append_total_row(coverage, "provincia", COUNTS, per=delivery.scopes())


def sort_for_display(report: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Sort a ``compute_coverage_by_area`` report, with each delivery contiguous and TOTAL last."""
    is_total = F.expr(f"provincia <=> '{TOTAL}' AND localidad IS NULL AND sexo IS NULL")
    sort_keys = [*scope_cols, is_total, *AREA, "sexo", "efectores"]
    if not scope_cols:
        return report.orderBy(sort_keys)
    num_partitions = report.sparkSession.sparkContext.defaultParallelism
    return report.repartition(num_partitions, *scope_cols).sortWithinPartitions(
        sort_keys
    )


def with_active_match_count(
    forms: DataFrame, active_list: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``matches``, the count of active list entries matching on tax id and ``extra_keys``."""
    match_counts = active_list.groupBy(*extra_keys, "cuit").agg(
        count("*").alias("matches")
    )
    return skew_join(forms, match_counts, [*extra_keys, "cuit"], "left").fillna(
        {"matches": 0}
    )


def compute_active_list_coverage(
    delivery: Delivery, active_list: DataFrame, listed: DataFrame | None = None
) -> DataFrame:
    """Compute coverage by province, with active list matches for each count and a TOTAL row.

    A match is a pair of a form and a list entry with the same tax id, so duplicates on either side
    multiply the count. The pairs are counted without being materialized.
    """
    return _count_coverage_with_matches(
        delivery, with_active_match_count(delivery.roster, active_list), listed
    )


def compute_office_list_coverage(
    deliveries: Delivery, senders: DataFrame, active_lists: DataFrame
) -> DataFrame:
    """Like ``compute_active_list_coverage``, but use the list of each delivery's ``oficina``."""
    forms = skew_join(deliveries.roster, senders, deliveries.scope, "left")
    return _count_coverage_with_matches(
        deliveries, with_active_match_count(forms, active_lists, ["oficina"]), None
    )


def _count_coverage_with_matches(
    delivery: Delivery, forms: DataFrame, listed: DataFrame | None
) -> DataFrame:
    province = col("prov_actividad").alias("provincia")
    people = forms.groupBy(*delivery.person, province).agg(
        F.sum("matches").alias("matches")
    )
    agg_exprs = {"efectores": f"count({PERSON})", "efectores_activos": "sum(matches)"}
    for flag in REGISTRIES:
        agg_exprs |= {
            flag: f"count_if({flag})",
            f"{flag}_activos": f"sum(if({flag}, matches, 0))",
        }
    coverage = (
        _with_presence_flags(people, delivery, listed)
        .groupBy(*delivery.scope, "provincia")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )
    return append_total_row(
        coverage, "provincia", list(agg_exprs), per=delivery.scopes()
    )


def count_members_by_mapped_sex(delivery: Delivery) -> DataFrame:
    """Count members by area and sex, without defaulting unknown codes to female."""
    return (
        drop_null_keys(_areas_with_sex(delivery), PERSON)
        .groupBy(*delivery.scope, *AREA, strict_sex_label().alias("sexo"))
        .agg(count_distinct(PERSON).alias("efectores"))
    )


def compute_coverage_rollup(delivery: StoredDelivery) -> DataFrame:
    """Compute coverage at locality, province and national level, counting a person once per row."""
    member_areas = (
        drop_null_keys(get_roster_areas(delivery), PERSON)
        .withColumn("area_level", explode_literals(["locality", "province"]))
        .withColumn("localidad", F.expr("if(area_level = 'locality', localidad, NULL)"))
    )
    national_coverage = count_coverage(delivery, delivery.members, []).withColumn(
        "area_level", lit("national")
    )
    area_coverage = count_coverage(delivery, member_areas, ["area_level", *AREA])
    return area_coverage.unionByName(national_coverage, allowMissingColumns=True)


def compute_coverage_by_normalized_area(delivery: Delivery) -> DataFrame:
    """Compute coverage by normalized area name, with the number of distinct locality spellings."""
    area_keys = [*delivery.scope, *AREA]
    member_areas = drop_null_keys(get_roster_areas(delivery), PERSON).withColumns(
        {"spelling": col("localidad"), **{column: fold(column) for column in AREA}}
    )
    spelling_counts = member_areas.groupBy(*area_keys).agg(
        count_distinct("spelling").alias("n_spellings")
    )
    return skew_join(
        spelling_counts,
        count_coverage(delivery, member_areas, AREA),
        area_keys,
        match_nulls=True,
    )


def compute_coverage_by_month(delivery: StoredDelivery) -> DataFrame:
    """Count members per job or benefit registry and month, with entries and exits.

    A member enters if absent the previous month, and is leaving if absent the next month.
    """
    months = drop_null_keys(
        payments(delivery).select("registry", PERSON, "period"), PERSON, "period"
    )
    month_index = period_to_month_index("period")
    # The window input is deduplicated to one row per month, however many records a person has.
    period_window = Window.partitionBy(PERSON, "registry").orderBy("period")
    return (
        months.distinct()
        .withColumns(
            {
                "entered": ~lag(month_index)
                .over(period_window)
                .eqNullSafe(month_index - 1),
                "leaving": ~lead(month_index)
                .over(period_window)
                .eqNullSafe(month_index + 1),
            }
        )
        .join(delivery.members, PERSON)
        .groupBy("registry", format_period("period").alias("periodo"))
        .agg(
            count("*").alias("n_members"),
            count_if("entered").alias("n_entered"),
            count_if("leaving").alias("n_leaving"),
        )
    )


def compute_registry_overlaps(delivery: StoredDelivery) -> DataFrame:
    """Compute member counts, intersection size and Jaccard index for each pair of registries."""
    pair_structs = ", ".join(
        f"""struct('{a}' AS registry_a, '{b}' AS registry_b, count_if({a}) AS n_a,
                   count_if({b}) AS n_b, count_if({a} AND {b}) AS n_both)"""
        for a, b in combinations(sorted(REGISTRIES), 2)
    )
    return (
        build_member_presence_flags(delivery)
        .selectExpr(f"array({pair_structs}) AS pairs")
        .selectExpr("inline(pairs)")
        .withColumn("jaccard", F.expr("try_divide(n_both, n_a + n_b - n_both)"))
    )


def coverage_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Count members by province, locality and sex, overall and in each of seven registries."""
    return compute_coverage_by_area(StoredDelivery(spark, folder))


def coverage_by_area_raw_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Report coverage by area with raw sex codes."""
    return compute_coverage_by_area(StoredDelivery(spark, folder), raw_sex=True)


def active_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report coverage by province, with match counts against the list of active tax ids."""
    delivery = StoredDelivery(spark, folder)
    return compute_active_list_coverage(delivery, delivery.active_list)


def roster_by_mapped_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Count members by area and sex, without defaulting unknown sex codes to female."""
    return count_members_by_mapped_sex(StoredDelivery(spark, folder))


def registry_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Flag which of the ten registries each member appears in."""
    return build_member_presence_flags(
        StoredDelivery(spark, folder), REGISTRIES | OTHER_REGISTRIES
    )


def coverage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Report coverage at locality, province and national level, counting a person once per row."""
    return compute_coverage_rollup(StoredDelivery(spark, folder))


def coverage_by_clean_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Report coverage by area, ignoring case, accents, whitespace and punctuation in its name."""
    return compute_coverage_by_normalized_area(StoredDelivery(spark, folder))


def coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly member counts and turnover for each job or benefit registry."""
    return compute_coverage_by_month(StoredDelivery(spark, folder))


def registry_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the members shared by each pair of registries."""
    return compute_registry_overlaps(StoredDelivery(spark, folder))


def coverage_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Report coverage by declared activity code."""
    delivery = StoredDelivery(spark, folder)
    return count_coverage(delivery, delivery.roster, ["cod_actividad"])


def coverage_by_member_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Report coverage by member type, with a TOTAL row."""
    delivery = StoredDelivery(spark, folder)
    return append_total_row(
        count_coverage(delivery, delivery.roster, ["tipo_ef"]), "tipo_ef", COUNTS
    )


def coverage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the coverage counts by area into grand totals."""
    return _count_area_coverage(StoredDelivery(spark, folder)).agg(*sums(COUNTS))
