"""Screening reports for case workers and policy makers: verdicts, evidence and violation rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    when,
)

from cotejo.catalog import PERSON
from cotejo.functions.labels import any_flag_set, concat_true_flag_names
from cotejo.functions.values import as_period, format_period, nan_to_null
from cotejo.operators.groups import union_by_name
from cotejo.operators.joins import flag_listed, listed_in, skew_join, drop_null_keys
from cotejo.operators.sampling import stratified_sample
from cotejo.plans.coverage import get_member_provinces
from cotejo.plans.holdings import (
    get_asset_records,
    owners_over_vehicle_limit,
    exceeds_vehicle_limit,
)
from cotejo.plans.screening import evaluate_rules
from cotejo.rules import CURRENT_LIMITS, RULES, Limits
from cotejo.sources.delivery import Delivery, StoredDelivery

INCOME_LIMITS = (30000, 45000, 60000, 70981, 85000, 100000, 150000)

_INCOME_RULES = ("dependiente", "jub_pen")


def compute_verdicts(
    delivery: Delivery, active_list: DataFrame, limits: Limits = CURRENT_LIMITS
) -> DataFrame:
    """Return one verdict per member: flagged, clear, or unchecked if no identity record exists."""
    person_key = delivery.person
    tax_ids = drop_null_keys(delivery.roster.select(*person_key, "cuit"), PERSON)
    members = (
        flag_listed(tax_ids, active_list, ["cuit"], "is_active")
        .groupBy(*person_key)
        .agg(bool_or("is_active").alias("is_active"))
    )
    rule_results = evaluate_rules(delivery, limits).select(
        *person_key,
        expr(" + ".join(f"int({rule})" for rule in RULES)).alias("n_rules"),
        concat_true_flag_names(RULES).alias("reasons"),
    )
    return members.join(rule_results, person_key, "left").selectExpr(
        *person_key,
        """CASE WHEN n_rules > 0 THEN 'flagged' WHEN n_rules = 0 THEN 'clear'
                ELSE 'unchecked' END AS verdict""",
        "coalesce(n_rules, 0) AS n_rules",
        "coalesce(reasons, '') AS reasons",
        "is_active",
    )


def summarize_evidence(
    delivery: Delivery, limits: Limits = CURRENT_LIMITS
) -> DataFrame:
    """Return the count, period range and maximum amount of violating records by person and rule."""
    person_key = delivery.person
    period = as_period().alias("period")

    def tag_records(rule: str, df: DataFrame, *detail_cols: Column | str) -> DataFrame:
        return df.select(*person_key, lit(rule).alias("rule_name"), *detail_cols)

    records = union_by_name(
        tag_records("identity", delivery.identities),
        tag_records("inmuebles", delivery.properties, period),
        tag_records("muebles", drop_null_keys(delivery.vehicles, "dominio"), period),
        tag_records(
            "servicio_domestico",
            delivery.jobs.where(limits.is_domestic_service()),
            period,
        ),
        tag_records(
            "dependiente", delivery.jobs.where(limits.is_over_income()), period, "monto"
        ),
        tag_records("juridicas", delivery.company_ties, period),
        tag_records(
            "jub_pen", delivery.pensions.where(limits.is_over_income()), period, "monto"
        ),
        tag_records("fallecido", delivery.deaths),
    )
    rule = col("rule_name")
    # After aggregation, each window partition has at most eight rows.
    n_identities = F.max(when(rule == "identity", col("n_records")))
    is_violation = (
        when(rule == "inmuebles", col("n_records") > limits.properties)
        .when(
            rule == "muebles",
            exceeds_vehicle_limit("n_identities", "n_records", limits.vehicles),
        )
        .otherwise(rule != "identity")
    )
    return (
        drop_null_keys(records, PERSON)
        .groupBy(*person_key, "rule_name")
        .agg(
            count("*").alias("n_records"),
            format_period("min(period)").alias("first_period"),
            format_period("max(period)").alias("last_period"),
            F.max("monto").alias("max_monto"),
        )
        .withColumn("n_identities", n_identities.over(Window.partitionBy(*person_key)))
        .where(col("n_identities").isNotNull() & is_violation)
        .drop("n_identities")
    )


def compute_violation_rates(
    delivery: Delivery, limits: Limits = CURRENT_LIMITS
) -> DataFrame:
    """Return the fraction of screened members per province who violate each rule, and any rule."""
    group_key = [*delivery.scope, "provincia"]
    screened = skew_join(
        get_member_provinces(delivery),
        evaluate_rules(delivery, limits),
        delivery.person,
    )
    return (
        screened.groupBy(*group_key)
        .agg(
            count("*").alias("n_screened"),
            *(count_if(rule).alias(rule) for rule in RULES),
            count_if(any_flag_set(RULES)).alias("any"),
        )
        .unpivot([*group_key, "n_screened"], [*RULES, "any"], "rule_name", "n_flagged")
        .selectExpr(
            *group_key,
            "rule_name",
            "n_screened",
            "n_flagged",
            "n_flagged / n_screened AS rate",
        )
    )


def sweep_income_limits(
    delivery: StoredDelivery,
    income_limits: Sequence[int] = INCOME_LIMITS,
    limits: Limits = CURRENT_LIMITS,
) -> DataFrame:
    """Count the people each income limit would flag, in a single pass over the registries."""
    non_income_rules = [rule for rule in RULES if rule not in _INCOME_RULES]
    screened = evaluate_rules(delivery, limits).select(
        "max_wage",
        "max_pension",
        greatest("max_wage", "max_pension").alias("max_income"),
        any_flag_set(non_income_rules).alias("other"),
    )
    counts_sql = ", ".join(
        f"""struct(bigint({limit}) AS income_limit,
                   count_if(max_wage > {limit}) AS n_job,
                   count_if(max_pension > {limit}) AS n_pension,
                   count_if(max_income > {limit} OR other) AS n_flagged,
                   count_if(max_income > {limit} AND NOT other) AS n_income_only)"""
        for limit in income_limits
    )
    return screened.selectExpr(f"array({counts_sql}) AS counts").selectExpr(
        "inline(counts)"
    )


def find_questionable_vehicle_flags(
    delivery: StoredDelivery, limits: Limits = CURRENT_LIMITS
) -> DataFrame:
    """Find people flagged by the vehicle rule whose currently held plates are within the limit.

    A plate is no longer held once someone has a later title to it. An undated title counts as held.
    """
    titles = drop_null_keys(get_asset_records(delivery), "plate").select(
        PERSON, "plate", "owned_from"
    )
    latest_title_dates = titles.groupBy("plate").agg(
        F.max("owned_from").alias("newest")
    )
    plate_counts = (
        skew_join(titles, latest_title_dates, ["plate"])
        .groupBy(PERSON, "plate")
        .agg(expr("bool_or(owned_from IS NULL OR owned_from = newest) AS held"))
        .groupBy(PERSON)
        .agg(count("*").alias("n_plates"), count_if("held").alias("n_still_held"))
    )
    reason = when(col("n_plates") > limits.vehicles, "sold_on").otherwise(
        "repeated_records"
    )
    return (
        owners_over_vehicle_limit(delivery, limits.vehicles)
        .select(PERSON)
        .join(plate_counts, PERSON, "left")
        .fillna(0, ["n_plates", "n_still_held"])
        .where(col("n_still_held") <= limits.vehicles)
        .withColumn("reason", reason)
    )


def find_corrected_wage_flags(
    delivery: StoredDelivery, limits: Limits = CURRENT_LIMITS
) -> DataFrame:
    """Find people with over-limit wages that were later corrected to within the limit.

    A correction is a later record for the same employer and month. ``n_standing`` counts the
    person's remaining over-limit wage records; if it is 0, the flag has no supporting evidence.
    """
    # A record with a null employer or period gets its own group, so it cannot be superseded.
    fallback_key = expr("if(cuit_empleador IS NULL OR period IS NULL, line_no, NULL)")
    is_over_limit = limits.is_over_income()
    wage_counts = (
        delivery.jobs.where(nan_to_null("monto").isNotNull())
        .withColumn("period", as_period())
        .groupBy(PERSON, "cuit_empleador", "period", fallback_key)
        .agg(
            count_if(is_over_limit).alias("n_over"),
            max_by(is_over_limit, "line_no").alias("stands"),
        )
        .where("n_over > 0")
        .groupBy(PERSON)
        .agg(
            expr("sum(if(stands, 0, n_over)) AS n_corrected"),
            expr("sum(if(stands, n_over, 0)) AS n_standing"),
        )
    )
    return listed_in(
        wage_counts.where("n_corrected > 0"), delivery.identities, [PERSON]
    )


def sample_members(roster: DataFrame, one_in_n: int = 20, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of members, stratified by province.

    A member listed in several provinces is assigned to the one that sorts first.
    """
    members = (
        drop_null_keys(roster, PERSON)
        .groupBy(PERSON)
        .agg(F.min("prov_actividad").alias("provincia"))
    )
    return stratified_sample(members, PERSON, ["provincia"], one_in_n, seed)


def member_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Report each member's verdict, its reasons, and whether they are still on the active list."""
    delivery = StoredDelivery(spark, folder)
    return compute_verdicts(delivery, delivery.active_list)


def screen_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Report the count, period range and maximum amount of the records supporting each flag."""
    return summarize_evidence(StoredDelivery(spark, folder))


def screen_rates_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fraction of each province's screened members who violate each rule."""
    return compute_violation_rates(StoredDelivery(spark, folder))


def income_limit_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many people the screening would flag at each of seven income limits."""
    return sweep_income_limits(StoredDelivery(spark, folder))


def vehicle_flags_to_review(spark: SparkSession, folder: str) -> DataFrame:
    """Report people whose vehicle flag is due only to duplicate records or vehicles since sold."""
    return find_questionable_vehicle_flags(StoredDelivery(spark, folder))


def flags_from_corrected_wages(spark: SparkSession, folder: str) -> DataFrame:
    """Report people flagged for wages later corrected, and how many wages remain over the limit."""
    return find_corrected_wage_flags(StoredDelivery(spark, folder))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 5% sample of each province's members for manual review."""
    return sample_members(StoredDelivery(spark, folder).roster)
