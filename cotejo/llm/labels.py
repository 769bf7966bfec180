"""Label preparation and bounded stratified sampling for classifier training."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32, greatest, lit, pmod, when, xxhash64


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def get_majority_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``(doc_id, label)`` by majority vote over each id's 0/1 values, dropping ties."""
    votes = labels.select("doc_id", col(column).cast("int").alias("vote"))
    return (
        votes.where("doc_id IS NOT NULL AND vote IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("vote").alias("share"))
        .where("share <> 0.5")
        .selectExpr("doc_id", "int(share > 0.5) AS label")
    )


def sample_per_class(
    df: DataFrame, class_cols: Sequence[str], key: str, per_class: int, seed: int
) -> DataFrame:
    """Sample about ``per_class`` rows per class by hashing ``key``; smaller classes are kept whole.

    Intended for a small number of classes. The result has at most ``per_class`` times the number of
    classes rows and is deduplicated by ``key`` within each class. The added ``weight`` column is
    the number of input rows that each sampled row represents.
    """
    counts = df.groupBy(*class_cols).count().collect()
    class_size = lit(1)
    for *values, count in counts:
        in_class = reduce(
            and_, (col(name) == value for name, value in zip(class_cols, values))
        )
        class_size = when(in_class, count).otherwise(class_size)
    key_hash = xxhash64(lit(seed), key)
    return (
        df.where(pmod(key_hash, class_size) < per_class)
        .dropDuplicates([*class_cols, key])
        .withColumn("weight", greatest(class_size / per_class, lit(1.0)))
        .orderBy(key_hash, *class_cols)
        .limit(per_class * len(counts))
    )
