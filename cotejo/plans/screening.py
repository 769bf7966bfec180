"""Screen identified people against the seven eligibility rules."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, min_by

from cotejo.catalog import PERSON
from cotejo.functions.labels import (
    any_flag_set,
    concat_true_flag_names,
    sex_label,
    yes_no,
)
from cotejo.functions.values import as_date, period_equals, nan_to_null
from cotejo.operators.groups import count_rows_by_key, sort_by_key, union_by_name
from cotejo.operators.joins import skew_join, drop_null_keys
from cotejo.plans.holdings import exceeds_vehicle_limit
from cotejo.rules import CURRENT_LIMITS, LEGACY_LIMITS, RULES, SCREENED_TABLES, Limits
from cotejo.sources.delivery import Delivery, StoredDelivery
from cotejo.sources.packages import Packages, read_stored_packages

REVIEW_DAY = date(2022, 6, 30)

_IDENTITY_COLUMNS = ("cuit", "ndoc", "deno", "sexo", "fnac")


def _build_rule_inputs(delivery: Delivery, limits: Limits) -> DataFrame:
    """Union the records of all screened registries, projecting only the columns the rules need."""
    person_key = delivery.person
    return drop_null_keys(
        union_by_name(
            delivery.identities.selectExpr(*person_key, "true AS identity"),
            delivery.properties.selectExpr(*person_key, "true AS property"),
            delivery.vehicles.selectExpr(*person_key, "dominio IS NOT NULL AS plated"),
            delivery.company_ties.selectExpr(*person_key, "true AS company"),
            delivery.deaths.selectExpr(*person_key, "true AS death"),
            delivery.jobs.select(
                *person_key,
                col("line_no").alias("job_no"),
                nan_to_null("monto").alias("wage"),
                limits.is_domestic_service().alias("domestic"),
                limits.is_over_income().alias("high_wage"),
            ),
            delivery.pensions.select(
                *person_key,
                col("line_no").alias("pension_no"),
                nan_to_null("monto").alias("pension"),
                limits.is_over_income().alias("high_pension"),
            ),
        ),
        PERSON,
    )


def evaluate_rules(delivery: Delivery, limits: Limits = CURRENT_LIMITS) -> DataFrame:
    """Return one row per identified person, flagging each rule that any of their records violates.

    All registries are aggregated in one shuffle into a fixed-size row per person. The row includes
    ``max_wage``, ``max_pension`` and two bitmasks of observed outcomes: a job's outcome is
    ``domestic + 2 * high_wage`` and a pension's is ``high_pension``. Spark prunes any aggregates
    that the caller does not select.
    """
    return (
        _build_rule_inputs(delivery, limits)
        .groupBy(*delivery.person)
        .agg(
            count("identity").alias("n_identities"),
            (count("property") > limits.properties).alias("inmuebles"),
            count_if("plated").alias("n_plates"),
            expr("count_if(domestic) > 0 AS servicio_domestico"),
            expr("count_if(high_wage) > 0 AS dependiente"),
            expr("count(company) > 0 AS juridicas"),
            expr("count_if(high_pension) > 0 AS jub_pen"),
            expr("count(death) > 0 AS fallecido"),
            F.max("wage").alias("max_wage"),
            F.max("pension").alias("max_pension"),
            expr(
                "bit_or(shiftleft(1, int(domestic) + 2 * int(high_wage))) AS job_outcomes"
            ),
            expr("bit_or(shiftleft(1, int(high_pension))) AS pension_outcomes"),
        )
        .where("n_identities > 0")
        .withColumn(
            "muebles",
            exceeds_vehicle_limit("n_identities", "n_plates", limits.vehicles),
        )
    )


def screen(
    delivery: Delivery, limits: Limits = CURRENT_LIMITS, *, show_death_date: bool = True
) -> DataFrame:
    """Run the official screening: return distinct rows of identity and Si/No flags with any Si.

    Flags from different records are not merged. Each person gets one row per combination of
    identity, job outcome, pension outcome and death date. Having no job or pension is treated
    the same as having one that violates no rule.
    """
    person_key = delivery.person
    outcomes = (
        evaluate_rules(delivery, limits)
        .where(any_flag_set(RULES))
        .selectExpr("*", "explode(array(0, 1, 2, 3)) AS job")
        .where("getbit(coalesce(job_outcomes, 1), job) = 1")
        .selectExpr("*", "explode(array(0, 1)) AS pension")
        .where("getbit(coalesce(pension_outcomes, 1), pension) = 1")
        .withColumns(
            {
                "servicio_domestico": expr("getbit(job, 0) = 1"),
                "dependiente": expr("getbit(job, 1) = 1"),
                "jub_pen": expr("pension = 1"),
            }
        )
        .where(any_flag_set(RULES))
    )
    identities = (
        delivery.identities.withColumn("sexo", sex_label())
        .select(*person_key, *_IDENTITY_COLUMNS, "grado_confiab")
        .distinct()
    )
    output_columns = list(_IDENTITY_COLUMNS)
    if show_death_date:
        death_dates = drop_null_keys(
            delivery.deaths.select(*person_key, "ffall"), PERSON
        ).distinct()
        # One ID may have many dates, and only an inner join can split skewed right-side partitions.
        deceased = skew_join(outcomes.where("fallecido"), death_dates, person_key)
        outcomes = union_by_name(deceased, outcomes.where("NOT fallecido"))
        output_columns.append("ffall")
    return skew_join(identities, outcomes, person_key).select(
        *person_key, *output_columns, "grado_confiab", *map(yes_no, RULES)
    )


def reasons(delivery: Delivery, limits: Limits = CURRENT_LIMITS) -> DataFrame:
    """Return each identified person's violated rules and their vehicle and PNC record counts."""
    tables = {"n_vehicle_rows": delivery.vehicles, "n_pnc_rows": delivery.table("PNC")}
    people = evaluate_rules(delivery, limits).select(
        *delivery.person, concat_true_flag_names(RULES).alias("reasons")
    )
    counts = count_rows_by_key(tables, delivery.person)
    return people.join(counts, delivery.person, "left").fillna(0, list(tables))


def find_layout_discrepancies(
    packages: Packages, limits: Limits = CURRENT_LIMITS
) -> DataFrame:
    """Find people whose reasons change when columns are resolved by header instead of by position.

    Reasons are null for a parse mode that does not identify the person.
    """
    parse_modes = {"reasons_by_position": False, "reasons_by_header": True}
    outcomes = (
        evaluate_rules(packages.parsed(by_header=by_header), limits).select(
            *packages.person, concat_true_flag_names(RULES).alias(name)
        )
        for name, by_header in parse_modes.items()
    )
    return (
        union_by_name(*outcomes)
        .groupBy(*packages.person)
        .agg(*(F.max(name).alias(name) for name in parse_modes))
        .where(" IS DISTINCT FROM ".join(parse_modes))
    )


def screen_first_records(
    delivery: Delivery, limits: Limits = CURRENT_LIMITS
) -> DataFrame:
    """Run the legacy screening: return one row per flagged identity record, sorted by person.

    Any vehicle or property is a violation. Only a person's first job and pension by line are checked.
    """
    person_key = delivery.person
    flagged_people = (
        _build_rule_inputs(delivery, limits)
        .where("identity IS NULL")
        .groupBy(*person_key)
        .agg(
            expr("count(property) > 0 AS inmuebles"),
            expr("count(plated) > 0 AS muebles"),
            min_by("domestic", "job_no").alias("servicio_domestico"),
            min_by("high_wage", "job_no").alias("dependiente"),
            expr("count(company) > 0 AS juridicas"),
            min_by("high_pension", "pension_no").alias("jub_pen"),
            expr("count(death) > 0 AS fallecido"),
        )
        .where(any_flag_set(RULES))
    )
    flagged_records = skew_join(
        delivery.numbered("DATOS"), flagged_people, person_key
    ).select(
        *person_key, "line_no", *_IDENTITY_COLUMNS, "grado_confiab", *map(yes_no, RULES)
    )
    return sort_by_key(flagged_records, person_key)


def screen_as_of(
    delivery: Delivery, as_of_date: date, limits: Limits = CURRENT_LIMITS
) -> DataFrame:
    """Return one row per identified person and rule violated on ``as_of_date``.

    Only jobs and pensions for that month are considered. A missing or unparseable date never
    clears a violation, and each person's plates are deduplicated before counting.
    """
    person_key = delivery.person

    def has_started(date_column: str) -> Column:
        return coalesce(as_date(date_column) <= as_of_date, lit(True))

    has_not_ended = coalesce(as_date("fecha_egreso") > as_of_date, lit(True))
    is_registered = coalesce(col("fecha_inscripcion") <= as_of_date, lit(True))
    is_in_period = period_equals(as_of_date.year * 100 + as_of_date.month)
    is_domestic = limits.is_domestic_service()
    is_high_income = limits.is_over_income()
    vehicles = drop_null_keys(delivery.vehicles, "dominio").where(
        has_started("fecha_titu_desde")
    )
    records_by_metric = {
        "n_identities": delivery.identities,
        "inmuebles": delivery.properties.where(is_registered),
        "muebles": vehicles.select(*person_key, "dominio").distinct(),
        "juridicas": delivery.company_ties.where(
            has_started("fecha_ingreso") & has_not_ended
        ),
        "jub_pen": delivery.pensions.where(is_in_period & is_high_income),
        "fallecido": delivery.deaths.where(has_started("ffall")),
    }
    rule_inputs = union_by_name(
        *(
            df.selectExpr(*person_key, f"true AS {name}")
            for name, df in records_by_metric.items()
        ),
        delivery.jobs.where(is_in_period & (is_domestic | is_high_income)).select(
            *person_key,
            is_domestic.alias("servicio_domestico"),
            is_high_income.alias("dependiente"),
        ),
    )
    count_exprs = (count_if(name).alias(name) for name in ("n_identities", *RULES))
    counts = drop_null_keys(rule_inputs, PERSON).groupBy(*person_key).agg(*count_exprs)
    threshold_sql = f"""CASE rule_name WHEN 'inmuebles' THEN {limits.properties}
                                 WHEN 'muebles' THEN {limits.vehicles} ELSE 0 END"""
    return (
        counts.where("n_identities > 0")
        .unpivot(person_key, list(RULES), "rule_name", "n_records")
        .where(f"n_records > {threshold_sql}")
        .drop("n_records")
    )


def eligibility_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Report identified people who violate any of the seven eligibility rules."""
    return screen(StoredDelivery(spark, folder))


def eligibility_screen_early(spark: SparkSession, folder: str) -> DataFrame:
    """Run the screening with the legacy income limit of 45000, omitting death dates."""
    return screen(StoredDelivery(spark, folder), LEGACY_LIMITS, show_death_date=False)


def eligibility_screen_first_record(spark: SparkSession, folder: str) -> DataFrame:
    """Run the legacy screening, which flags any asset and checks only the first job and pension."""
    return screen_first_records(StoredDelivery(spark, folder))


def screen_as_of_date(spark: SparkSession, folder: str) -> DataFrame:
    """Report each person's rule violations as of the mid-2022 review date."""
    return screen_as_of(StoredDelivery(spark, folder), REVIEW_DAY)


def package_layout_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Report people misclassified by the regular run due to schema drift from the catalog."""
    return find_layout_discrepancies(
        read_stored_packages(spark, folder, SCREENED_TABLES).staged()
    )
