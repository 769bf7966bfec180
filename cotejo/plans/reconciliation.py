"""Reconcile the roster with the active list and the submitted forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr, trim

from cotejo.catalog import CODE_PAGE, PERSON
from cotejo.operators.groups import union_by_name
from cotejo.operators.joins import drop_null_keys
from cotejo.sources.delivery import StoredDelivery
from cotejo.sources.loose import (
    FORM_LAYOUT,
    fixed_width_slices,
    land_stored_files,
    read_lines,
)


def _compare_key_counts(roster: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Count rows on each side (``n_roster``, ``n_other``) and ``n_people`` per non-null key."""
    tagged_rows = union_by_name(
        roster.selectExpr(key, PERSON, "true AS on_roster"),
        other.selectExpr(key, "false AS on_roster"),
    )
    return (
        drop_null_keys(tagged_rows, key)
        .groupBy(key)
        .agg(
            expr("count_if(on_roster) AS n_roster"),
            expr("count_if(NOT on_roster) AS n_other"),
            count_distinct(PERSON).alias("n_people"),
        )
    )


def reconcile_active_list(roster: DataFrame, active_list: DataFrame) -> DataFrame:
    """Return each tax ID's match status and whether its duplicates inflate the active counts."""
    return _compare_key_counts(roster, active_list, "cuit").selectExpr(
        "cuit",
        "n_roster",
        "n_other AS n_list",
        "n_people",
        """CASE WHEN n_other = 0 THEN 'roster_only' WHEN n_roster = 0 THEN 'list_only'
                ELSE 'both' END AS status""",
        "least(n_roster, n_other) > 0 AND greatest(n_roster, n_other) > 1 AS inflates",
    )


def reconcile_submissions(roster: DataFrame, sent_lines: DataFrame) -> DataFrame:
    """Count sent and returned rows per form number and report whether anyone was identified."""
    form_key = "nro_formulario"
    sent_forms = sent_lines.selectExpr(
        f"trim({fixed_width_slices(FORM_LAYOUT)[form_key]}) AS {form_key}"
    )
    returned_forms = roster.withColumn(form_key, trim(form_key))
    return (
        _compare_key_counts(returned_forms, sent_forms, form_key)
        .where(f"{form_key} <> ''")
        .selectExpr(
            form_key,
            "n_other AS n_sent",
            "n_roster AS n_returned",
            "n_people",
            """CASE WHEN n_roster = 0 THEN 'not_returned' WHEN n_other = 0 THEN 'not_sent'
                    WHEN n_people = 0 THEN 'unidentified' ELSE 'identified' END AS status""",
        )
    )


def active_list_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the active list with the roster by tax ID, flagging duplicates that inflate counts."""
    delivery = StoredDelivery(spark, folder)
    return reconcile_active_list(delivery.roster, delivery.active_list)


def submission_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the submitted forms with the returned roster."""
    sent_lines = read_lines(spark, land_stored_files(spark, folder, "envio"), CODE_PAGE)
    return reconcile_submissions(StoredDelivery(spark, folder).roster, sent_lines)
