"""Compare local office deliveries over time and across offices.

``receipts`` maps each ``paquete_id`` to its ``oficina`` and ``corte``. When an office has several
readable packages for one cutoff, the one with the highest ID is used.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    struct,
    when,
)

from cotejo.catalog import DATA_TABLES, PACKAGE, PERSON
from cotejo.functions.labels import any_flag_set
from cotejo.functions.values import as_period, format_period
from cotejo.operators.columns import select_once
from cotejo.operators.groups import count_rows_by_key, filter_groups, keep_last
from cotejo.operators.joins import flag_listed, listed_in, skew_join, drop_null_keys
from cotejo.plans.screening import evaluate_rules
from cotejo.rules import CURRENT_LIMITS, RULES, SCREENED_TABLES, Limits
from cotejo.sinks.scratch import materialize
from cotejo.sources.delivery import Delivery, read_table
from cotejo.sources.packages import read_stored_packages

_SELF_EMPLOYMENT = "EMPLEO_INDEPENDIENTE"
_COMPARISON_KEY = ("oficina", "corte", "previous_corte")


def _get_latest_package_per_cutoff(
    packages: Delivery, receipts: DataFrame
) -> DataFrame:
    readable_packages = listed_in(receipts, packages.scopes(), [PACKAGE])
    return readable_packages.groupBy("oficina", "corte").agg(
        F.max(PACKAGE).alias(PACKAGE)
    )


def _pair_consecutive_packages(packages: Delivery, receipts: DataFrame) -> DataFrame:
    """Pair each office's packages from consecutive cutoffs, with one row per ``side`` of the pair."""
    office_window = Window.partitionBy("oficina").orderBy("corte")
    return (
        _get_latest_package_per_cutoff(packages, receipts)
        .withColumnRenamed(PACKAGE, "after")
        .withColumns(
            {
                "before": lag("after").over(office_window),
                "previous_corte": lag("corte").over(office_window),
            }
        )
        .where("before IS NOT NULL")
        .unpivot(list(_COMPARISON_KEY), ["before", "after"], "side", PACKAGE)
    )


def detect_status_changes(
    packages: Delivery, receipts: DataFrame, limits: Limits = CURRENT_LIMITS
) -> DataFrame:
    """Find people whose status (absent, clear, flagged) changed since the office's previous cutoff."""
    people = evaluate_rules(packages, limits).select(
        PACKAGE, PERSON, any_flag_set(RULES).alias("flagged")
    )
    status_exprs = (
        expr(f"""CASE max(if(side = '{side}', flagged, NULL)) WHEN true THEN 'flagged'
                   WHEN false THEN 'clear' ELSE 'absent' END AS status_{side}""")
        for side in ("before", "after")
    )
    return (
        skew_join(people, _pair_consecutive_packages(packages, receipts), [PACKAGE])
        .groupBy("oficina", "corte", PERSON, "previous_corte")
        .agg(*status_exprs)
        .where("status_before <> status_after")
    )


def detect_volume_anomalies(
    packages: Delivery, receipts: DataFrame, factor: float = 2
) -> DataFrame:
    """Find tables that grew or shrank by more than ``factor`` since the office's previous cutoff."""
    row_counts = packages.listings(DATA_TABLES).groupBy(PACKAGE, "tabla").count()
    count_columns = ("n_rows_before", "n_rows_after")
    return (
        row_counts.join(_pair_consecutive_packages(packages, receipts), PACKAGE)
        .groupBy(*_COMPARISON_KEY, "tabla")
        .agg(
            expr("sum(if(side = 'before', count, 0)) AS n_rows_before"),
            expr("sum(if(side = 'after', count, 0)) AS n_rows_after"),
        )
        .where(greatest(*count_columns) > least(*count_columns) * factor)
    )


def find_shared_members(packages: Delivery, receipts: DataFrame) -> DataFrame:
    """Return one row per person and office for people on the latest roster of multiple offices."""
    latest_packages = keep_last(
        _get_latest_package_per_cutoff(packages, receipts), ["oficina"], "corte"
    )
    members = skew_join(packages.members, latest_packages, [PACKAGE]).select(
        PERSON, *latest_packages.columns
    )
    return filter_groups(materialize(members), [PERSON], count("*") > 1)


def summarize_self_employment(packages: Delivery, receipts: DataFrame) -> DataFrame:
    """Summarize each person's self-employment months and latest category across all offices."""
    latest_packages = _get_latest_package_per_cutoff(packages, receipts)
    records = listed_in(packages.table(_SELF_EMPLOYMENT), latest_packages, [PACKAGE])
    periods = select_once(records, PERSON, "categoria", period=as_period())
    period_category = when(isnotnull("categoria"), struct("period", "categoria"))
    return (
        drop_null_keys(periods, PERSON, "period")
        .groupBy(PERSON)
        .agg(
            format_period("min(period)").alias("first_period"),
            format_period("max(period)").alias("last_period"),
            count_distinct("period").alias("n_months"),
            count_distinct("categoria").alias("n_categories"),
            F.max(period_category)["categoria"].alias("last_category"),
        )
    )


def classify_active_list_entries(
    packages: Delivery, receipts: DataFrame, active_lists: DataFrame
) -> DataFrame:
    """Return the entry count and roster status of each tax ID on an office's active list.

    The first matching status applies: ``on_roster`` (on the office's latest roster), ``other_office``
    (on another office's latest), ``dropped`` (on one of its own earlier rosters), else ``unknown``.
    """
    is_latest = col("corte") == F.max("corte").over(Window.partitionBy("oficina"))
    cutoff_packages = _get_latest_package_per_cutoff(packages, receipts).withColumn(
        "is_newest", is_latest
    )
    rosters = materialize(
        skew_join(
            drop_null_keys(packages.roster, "cuit").select(PACKAGE, "cuit"),
            cutoff_packages,
            [PACKAGE],
        )
        .groupBy("oficina", "cuit")
        .agg(bool_or("is_newest").alias("is_current"))
    )
    entry_counts = count_rows_by_key({"n_entries": active_lists}, ["oficina", "cuit"])
    return (
        entry_counts.join(rosters, ["oficina", "cuit"], "left")
        .transform(flag_listed, rosters.where("is_current"), ["cuit"], "on_any")
        .selectExpr(
            *entry_counts.columns,
            """CASE WHEN is_current THEN 'on_roster' WHEN on_any THEN 'other_office'
                    WHEN NOT is_current THEN 'dropped' ELSE 'unknown' END AS standing""",
        )
    )


def office_list_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each office's active tax IDs with the rosters to find incorrectly listed IDs."""
    receipts, active_lists = (
        read_table(spark, folder, name) for name in ("paquetes", "cuits_oficinas")
    )
    return classify_active_list_entries(
        read_stored_packages(spark, folder, ["B00"]).staged(), receipts, active_lists
    )


def self_employment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Report each person's self-employment months and latest category across all deliveries."""
    packages = read_stored_packages(spark, folder, [_SELF_EMPLOYMENT]).staged()
    return summarize_self_employment(packages, read_table(spark, folder, "paquetes"))


def package_screen_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report people who were flagged, cleared, added or removed between an office's deliveries."""
    packages = read_stored_packages(spark, folder, SCREENED_TABLES).staged()
    return detect_status_changes(packages, read_table(spark, folder, "paquetes"))


def package_volume_swings(spark: SparkSession, folder: str) -> DataFrame:
    """Report tables that more than halved or doubled between deliveries, often a partial extract."""
    packages = read_stored_packages(spark, folder).staged()
    return detect_volume_anomalies(packages, read_table(spark, folder, "paquetes"))


def members_of_several_offices(spark: SparkSession, folder: str) -> DataFrame:
    """Report people on the current roster of multiple offices, who may receive duplicate payments."""
    packages = read_stored_packages(spark, folder, ["B00"]).staged()
    return find_shared_members(packages, read_table(spark, folder, "paquetes"))
