"""Monthly HyperLogLog sketches for estimating distinct people per registry over any month range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from cotejo.catalog import PERSON
from cotejo.functions.values import format_period
from cotejo.operators.groups import sketch_merge_salt
from cotejo.operators.joins import drop_null_keys
from cotejo.plans.income import payments
from cotejo.sinks.scratch import materialize
from cotejo.sinks.store import Store, create_scratch_store, upsert
from cotejo.sources.delivery import StoredDelivery

SKETCHES = "sketches"

# 2**14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_REGISTRY_MONTH_KEY = ("registry", "periodo")


def update_sketches(folder: str, store: Store) -> None:
    """Idempotently merge a delivery's employment and benefit records into the sketches."""
    partial_sketches_df = materialize(
        drop_null_keys(payments(StoredDelivery(store.spark, folder)), PERSON, "period")
        .withColumns({"periodo": format_period("period"), "lane": sketch_merge_salt()})
        .groupBy(*_REGISTRY_MONTH_KEY, "lane")
        .agg(hll_sketch_agg(PERSON, _HLL_LG_CONFIG_K).alias("sketch"))
        .drop("lane")
    )
    grouped_sketches = store.beside_stored(SKETCHES, partial_sketches_df).groupBy(
        *_REGISTRY_MONTH_KEY
    )
    store.commit(
        {
            SKETCHES: upsert(
                grouped_sketches.agg(hll_union_agg("sketch").alias("sketch")),
                _REGISTRY_MONTH_KEY,
            )
        }
    )


def _estimate_distinct_people(sketches_df: DataFrame, *group_cols: str) -> DataFrame:
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches_df.groupBy(*group_cols).agg(estimate.alias("approx_people"))


def estimate_people_between(
    store: Store, first_period: str, last_period: str
) -> DataFrame:
    """Estimate distinct people per registry over an inclusive range of yyyyMM months."""
    sketches_df = store.read(SKETCHES).where(
        col("periodo").between(first_period, last_period)
    )
    return _estimate_distinct_people(sketches_df, "registry")


def estimate_people_by_period(store: Store) -> DataFrame:
    """Estimate distinct people per registry for each month, each year and overall (ALL)."""
    spans = expr("explode(array(periodo, left(periodo, 4), 'ALL'))")
    return _estimate_distinct_people(
        store.read(SKETCHES).withColumn("span", spans), "registry", "span"
    )


def approx_coverage_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Store the monthly sketches and derive monthly, yearly and overall estimates from them alone."""
    store = create_scratch_store(spark)
    update_sketches(folder, store)
    return estimate_people_by_period(store)
