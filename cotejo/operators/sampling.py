"""Exact stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from cotejo.operators.joins import skew_join

_RANGE_BITS = 14


def stratified_sample(
    df: DataFrame, key: str, strata: Sequence[str], one_in_n: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n_stratum / one_in_n)`` rows from each stratum.

    Adds ``n_stratum`` and ``sample_weight``. Keys must be unique. The rows with the lowest key
    hashes are selected, so the sample does not depend on row order. To avoid sorting a whole
    stratum in one task, hashes are counted in 2**14 range buckets and ranked within each bucket.
    """
    if one_in_n < 1:
        raise ValueError("one_in must be at least 1")
    bucket_key = [*strata, "_range"]
    hashed = df.withColumn("_ticket", xxhash64(lit(seed), key)).withColumn(
        "_range", shiftright("_ticket", 64 - _RANGE_BITS)
    )
    stratum_window = Window.partitionBy(*strata)
    quotas = (
        hashed.groupBy(*bucket_key)
        .agg(count("*").alias("_size"))
        .select(
            *bucket_key,
            F.sum("_size").over(stratum_window).alias("n_stratum"),
            (
                F.sum("_size").over(stratum_window.orderBy("_range")) - col("_size")
            ).alias("_ahead"),
        )
        .withColumn("_wanted", expr(f"(n_stratum + {one_in_n - 1}) div {one_in_n}"))
        .where("_ahead < _wanted")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_key).orderBy("_ticket", key)
    )
    return (
        skew_join(hashed, quotas, bucket_key, match_nulls=True)
        .withColumn("_place", rank_in_bucket)
        .where("_ahead + _place <= _wanted")
        .selectExpr(*df.columns, "n_stratum", "n_stratum / _wanted AS sample_weight")
    )
