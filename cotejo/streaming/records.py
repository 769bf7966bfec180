"""Streaming jobs for registry records. They use no watermark, so late data is never dropped."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, min_by, when
from pyspark.sql.streaming import StreamingQuery

from cotejo.catalog import PERSON
from cotejo.functions.text import plate
from cotejo.functions.values import as_period, date_to_period, format_period
from cotejo.operators.columns import select_once
from cotejo.operators.groups import union_by_name
from cotejo.operators.joins import listed_in, skew_join, drop_null_keys
from cotejo.plans.coverage import get_roster_areas
from cotejo.plans.income import filter_after_death, death_dates
from cotejo.rules import CURRENT_LIMITS, Limits
from cotejo.sinks.filesystem import Folder
from cotejo.sinks.scratch import materialize
from cotejo.sinks.store import Change, Store, append, upsert
from cotejo.sources.delivery import StoredDelivery
from cotejo.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    deduplicate_stream,
    read_landing_stream,
    replay,
    start_stream_to_store,
)

ALERTS = "alerts"
OWNERS = "owners"
COVERAGE = "coverage"
MATCHES = "matches"

_PLATE_COUNTS = "plate_counts"
_PAYMENTS = "payments"
_DEATH_DATES = "death_dates"

# Synthetic arrival order for tables that have no ordering column.
_HASH_ORDER = "hash(*)"


def _accumulate_counts(
    store: Store, dataset: str, df: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Return the running total for each key in ``df``: its row count plus the stored count."""
    batch_counts = df.groupBy(*keys).agg(count("*").alias(count_column))
    return (
        store.beside_stored(dataset, batch_counts)
        .groupBy(*keys)
        .agg(F.sum(count_column).alias(count_column))
    )


def _filter_to_batch_people(batch_df: DataFrame, static_df: DataFrame) -> DataFrame:
    """Filter a large static table to the people in a materialized batch to reduce shuffle size."""
    return listed_in(static_df, batch_df, [PERSON])


def watch_jobs(
    landing: str,
    store: Store,
    delivery: StoredDelivery,
    limits: Limits = CURRENT_LIMITS,
    pace: StreamConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert one alert per ``delivery`` member and employment rule, with its first matching record.

    Records are aggregated before the roster join, so a skewed placeholder ID is already collapsed.
    """
    alert_keys = [PERSON, "rule_name"]
    triggered_rules = array(
        when(limits.is_domestic_service(), "servicio_domestico"),
        when(limits.is_over_income(), "dependiente"),
    )
    jobs = read_landing_stream(store.spark, landing, "empleo_dependiente", pace)
    alerts = (
        drop_null_keys(
            jobs.withColumn("rule_name", explode(triggered_rules)), *alert_keys
        )
        .groupBy(*alert_keys)
        .agg(
            count("*").alias("n_records"),
            F.min("line_no").alias("first_line_no"),
            min_by("periodo_base", "line_no").alias("periodo_base"),
        )
    )

    def build_changes(batch_df: DataFrame, scratch: Folder) -> dict[str, Change]:
        batch_df = materialize(batch_df, scratch)
        member_alerts = listed_in(
            batch_df, _filter_to_batch_people(batch_df, delivery.roster), [PERSON]
        )
        return {ALERTS: upsert(member_alerts, alert_keys)}

    return start_stream_to_store(store, alerts, build_changes, pace)


def watch_vehicles(
    landing: str,
    store: Store,
    delivery: StoredDelivery,
    limits: Limits = CURRENT_LIMITS,
    pace: StreamConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Track the people identified in ``delivery`` whose distinct plate count exceeds the limit.

    The state store holds one entry per person and plate instead of a set of plates per person.
    """
    vehicles = read_landing_stream(store.spark, landing, "padron_automotores", pace)
    plates = deduplicate_stream(select_once(vehicles, PERSON, plate=plate()).dropna())

    def build_changes(new_plates: DataFrame, scratch: Folder) -> dict[str, Change]:
        new_plates = materialize(new_plates, scratch)
        totals = _accumulate_counts(
            store, _PLATE_COUNTS, new_plates, [PERSON], "n_plates"
        )
        over_limit = totals.where(col("n_plates") > limits.vehicles)
        owners = listed_in(
            over_limit,
            _filter_to_batch_people(new_plates, delivery.identities),
            [PERSON],
        )
        return {
            _PLATE_COUNTS: upsert(totals, [PERSON]),
            OWNERS: upsert(owners, [PERSON]),
        }

    return start_stream_to_store(store, plates, build_changes, pace)


def watch_benefits(
    landing: str,
    store: Store,
    delivery: StoredDelivery,
    pace: StreamConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain an exact count of ``delivery`` members per province, registry and month."""
    group_keys = ["provincia", "tabla", "periodo"]
    benefits = read_landing_stream(store.spark, landing, "beneficios", pace)
    benefit_months = deduplicate_stream(
        select_once(benefits, PERSON, "tabla", period=as_period()).dropna()
    )

    def build_changes(new_months: DataFrame, scratch: Folder) -> dict[str, Change]:
        recipients = materialize(new_months, scratch).withColumn(
            "periodo", format_period("period")
        )
        provinces = (
            _filter_to_batch_people(recipients, get_roster_areas(delivery))
            .drop("localidad")
            .distinct()
        )
        members = skew_join(recipients, provinces, [PERSON])
        return {
            COVERAGE: upsert(
                _accumulate_counts(store, COVERAGE, members, group_keys, "n_members"),
                group_keys,
            )
        }

    return start_stream_to_store(store, benefit_months, build_changes, pace)


def watch_deaths(
    landing: str, store: Store, pace: StreamConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Match benefit records with death notices, regardless of arrival order.

    A stream-stream join would keep all payments for a skewed placeholder ID in one task's state, so
    both histories are stored as tables instead. New payments are joined to all known deaths, and
    historical payments to the deaths inserted or updated by this batch. A death date can only move
    earlier, so matches are never retracted. Payment history is append-only, and is read only for
    periods after the earliest inserted or updated death date.
    """
    benefits = read_landing_stream(store.spark, landing, "beneficios", pace)
    deaths = read_landing_stream(store.spark, landing, "fallecidos", pace)
    events = union_by_name(
        benefits.select("line_no", PERSON, "tabla", as_period().alias("period")),
        deaths.select(PERSON, "ffall"),
    )

    def build_changes(batch_df: DataFrame, scratch: Folder) -> dict[str, Change]:
        new_events = materialize(batch_df, scratch)
        new_payments = drop_null_keys(new_events, PERSON, "period").drop("ffall")
        changed_deaths = all_deaths = death_dates(new_events)
        affected_payments = new_payments
        if _DEATH_DATES in store.datasets:
            stored_deaths = store.read(_DEATH_DATES)
            changed_deaths = materialize(
                changed_deaths.join(
                    stored_deaths.toDF(PERSON, "known_date"), PERSON, "left"
                )
                .where("known_date IS NULL OR death_date < known_date")
                .drop("known_date"),
                scratch,
            )
            all_deaths = union_by_name(
                changed_deaths, stored_deaths.join(changed_deaths, PERSON, "left_anti")
            )
            if min_period := changed_deaths.agg(
                F.min(date_to_period("death_date"))
            ).first()[0]:
                payment_history = store.read(_PAYMENTS).where(
                    col("period") > min_period
                )
                affected_payments = union_by_name(
                    new_payments, listed_in(payment_history, changed_deaths, [PERSON])
                )
        matches = filter_after_death(affected_payments, all_deaths).select(
            "line_no",
            PERSON,
            "tabla",
            format_period("period").alias("periodo"),
            "death_date",
        )
        return {
            MATCHES: upsert(matches, ["line_no"]),
            _PAYMENTS: append(new_payments.sortWithinPartitions("period")),
            _DEATH_DATES: upsert(changed_deaths, [PERSON]),
        }

    return start_stream_to_store(store, events, build_changes, pace, logs=[_PAYMENTS])


def stream_job_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the employment records as a stream and return the alerts per member and rule."""
    start_query = partial(watch_jobs, delivery=StoredDelivery(spark, folder))
    return replay(spark, folder, {"empleo_dependiente": "line_no"}, start_query).read(
        ALERTS
    )


def stream_vehicle_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the vehicle records as a stream and return the people with more than two plates."""
    start_query = partial(watch_vehicles, delivery=StoredDelivery(spark, folder))
    return replay(spark, folder, {"padron_automotores": _HASH_ORDER}, start_query).read(
        OWNERS
    )


def stream_benefit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the benefit records as a stream and return the monthly coverage per province."""
    start_query = partial(watch_benefits, delivery=StoredDelivery(spark, folder))
    return replay(spark, folder, {"beneficios": "line_no"}, start_query).read(COVERAGE)


def stream_payments_after_death(spark: SparkSession, folder: str) -> DataFrame:
    """Replay benefits and death notices as streams and return the payments made after death."""
    order_by_table = {"beneficios": "line_no", "fallecidos": _HASH_ORDER}
    return replay(spark, folder, order_by_table, watch_deaths).read(MATCHES)
