"""Cluster localities by their members' registry coverage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cotejo.operators.joins import drop_null_keys
from cotejo.plans.coverage import AREA, REGISTRIES, count_coverage, get_roster_areas
from cotejo.sinks.scratch import materialize
from cotejo.sources.delivery import StoredDelivery


def segment_localities(
    delivery: StoredDelivery, n_segments: int = 4, min_members: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each locality a k-means segment based on the share of its members in each registry."""
    shares_sql = ", ".join(f"{registry} / efectores" for registry in REGISTRIES)
    localities = materialize(
        count_coverage(
            delivery, drop_null_keys(get_roster_areas(delivery), *AREA), AREA
        )
        .where(col("efectores") >= min_members)
        .selectExpr(*AREA, "efectores AS n_members", f"array({shares_sql}) AS shares")
    )
    k = min(n_segments, localities.select("shares").distinct().count())
    if k < 2:
        return localities.selectExpr(*AREA, "n_members", "0 AS segment")
    features_df = localities.withColumn("features", array_to_vector("shares"))
    model = KMeans(k=k, seed=seed, predictionCol="segment").fit(features_df)
    return model.transform(features_df).select(*AREA, "n_members", "segment")


def locality_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster localities by registry coverage so that similar localities can be compared."""
    return segment_localities(StoredDelivery(spark, folder))
