"""Worklists: record- and person-level lookups that staff use between official reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from cotejo.catalog import EMPLOYMENT_TABLE, PENSIONS_TABLE, PERSON
from cotejo.functions.labels import any_flag_set, yes_no
from cotejo.operators.groups import (
    count_rows_by_key,
    filter_groups,
    keep_first,
    sort_by_key,
    union_by_name,
)
from cotejo.operators.joins import flag_listed, listed_in, skew_join, drop_null_keys
from cotejo.plans.coverage import (
    REGISTRIES,
    with_active_match_count,
    build_member_presence_flags,
    build_presence_flags,
)
from cotejo.plans.holdings import owners_over_property_limit
from cotejo.plans.screening import evaluate_rules
from cotejo.rules import CURRENT_LIMITS, RULES
from cotejo.sources.delivery import StoredDelivery

_FORM_COLUMNS = (PERSON, "qid", "cuit")


def contact_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, phone number and address on each form, for sending notices."""
    return StoredDelivery(spark, folder).roster.selectExpr(
        PERSON,
        "nro_formulario",
        "apellido_orig AS apellido",
        "nombre_orig AS nombre",
        "telefono",
        "concat_ws(' ', calle, numero, piso, depto) AS domicilio",
        "cod_post",
        "localidad",
        "prov_orig AS provincia",
    )


def flagged_people(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per person who violates a rule, with a boolean column per rule."""
    return (
        evaluate_rules(StoredDelivery(spark, folder))
        .where(any_flag_set(RULES))
        .select(PERSON, *RULES)
    )


def domestic_service_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the employment records from the domestic-service database."""
    return StoredDelivery(spark, folder).jobs.where(
        CURRENT_LIMITS.is_domestic_service()
    )


def records_over_income_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the individual wage and pension records that exceed the income limit."""
    delivery = StoredDelivery(spark, folder)
    output_columns = ("line_no", PERSON, "periodo_base", "monto")
    income_dfs = (
        delivery.table(name).selectExpr(f"'{name}' AS registry", *output_columns)
        for name in (EMPLOYMENT_TABLE, PENSIONS_TABLE)
    )
    return union_by_name(*income_dfs).where(CURRENT_LIMITS.is_over_income())


def jobs_of_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return only the employment records of people on the roster."""
    delivery = StoredDelivery(spark, folder)
    return listed_in(delivery.jobs, delivery.roster, [PERSON])


def distinct_job_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the employment records deduplicated on all columns except ``line_no``."""
    return StoredDelivery(spark, folder).jobs.drop("line_no").distinct()


def first_pension_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's first pension record in file order, as used by the legacy screening."""
    return keep_first(StoredDelivery(spark, folder).pensions, [PERSON], "line_no")


def death_register(spark: SparkSession, folder: str) -> DataFrame:
    """Return all death records sorted by person, so that conflicting records are adjacent."""
    return sort_by_key(StoredDelivery(spark, folder).numbered("FALLECIDOS"), [PERSON])


def vehicles_with_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Join each identified person's vehicle records to their best-graded name and tax id."""
    delivery = StoredDelivery(spark, folder)
    sort_key = "struct(isnull(grado_confiab), grado_confiab, isnull(deno), deno, isnull(cuit), cuit)"
    owners = keep_first(
        delivery.identities.select(PERSON, "deno", "cuit", "grado_confiab"),
        [PERSON],
        sort_key,
    )
    vehicles = delivery.vehicles.select(PERSON, "dominio", "fecha_titu_desde")
    return skew_join(vehicles, owners, [PERSON])


def vehicle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and plated vehicle records per owner; the vehicle rules have used both."""
    return (
        drop_null_keys(StoredDelivery(spark, folder).vehicles, PERSON)
        .groupBy(PERSON)
        .agg(count("*").alias("n_records"), count("dominio").alias("n_plated"))
    )


def property_counts_over_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the people over the property limit, with their property record counts."""
    return owners_over_property_limit(StoredDelivery(spark, folder))


def identities_with_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each identity record with vehicle and property ownership flags."""
    delivery = StoredDelivery(spark, folder)
    return (
        delivery.identities.select(PERSON, "cuit", "deno")
        .transform(flag_listed, delivery.vehicles, [PERSON], "has_vehicle")
        .transform(flag_listed, delivery.properties, [PERSON], "has_property")
    )


def member_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each member's records in each screened registry."""
    delivery = StoredDelivery(spark, folder)
    registries = {
        "n_identities": delivery.identities,
        "n_jobs": delivery.jobs,
        "n_pensions": delivery.pensions,
        "n_vehicles": delivery.vehicles,
        "n_properties": delivery.properties,
        "n_company_ties": delivery.company_ties,
        "n_deaths": delivery.deaths,
    }
    counts = count_rows_by_key(registries, [PERSON])
    return delivery.members.join(counts, PERSON, "left").fillna(0, list(registries))


def member_checklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return a checklist for local offices with Si or No for each member and registry."""
    return build_member_presence_flags(StoredDelivery(spark, folder)).select(
        PERSON, *map(yes_no, REGISTRIES)
    )


def forms_with_registries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per form, identified or not, with a presence flag per registry."""
    delivery = StoredDelivery(spark, folder)
    forms = skew_join(
        delivery.roster.select(*_FORM_COLUMNS),
        build_presence_flags(delivery),
        [PERSON],
        "left",
    )
    return forms.fillna(False, list(REGISTRIES))


def forms_on_active_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return each form with the number of active-list entries that match its tax id."""
    delivery = StoredDelivery(spark, folder)
    return with_active_match_count(
        delivery.roster.select(*_FORM_COLUMNS), delivery.active_list
    )


def deceased_still_active(spark: SparkSession, folder: str) -> DataFrame:
    """Return each form with active and deceased flags, marked for cancellation if both are set."""
    delivery = StoredDelivery(spark, folder)
    return (
        delivery.roster.select(*_FORM_COLUMNS)
        .transform(flag_listed, delivery.active_list, ["cuit"], "is_active")
        .transform(flag_listed, delivery.deaths, [PERSON], "is_deceased")
        .selectExpr("*", "is_active AND is_deceased AS to_cancel")
    )


def forms_in_several_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Return all forms of members who applied in multiple provinces (double-counted in TOTAL rows)."""
    forms = StoredDelivery(spark, folder).roster.select(
        *_FORM_COLUMNS, "prov_actividad", "localidad"
    )
    return filter_groups(forms, [PERSON], count_distinct("prov_actividad") > 1)
