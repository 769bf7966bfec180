"""Helpers for reading the corpus tables and identifying document rows by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from cotejo.operators.joins import skew_join


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``(doc_id, text)`` to avoid name collisions with an operator's own columns."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty())


def row_key() -> Column:
    """Build a non-null key shared only by rows with the same id and text."""
    return concat_ws(":", "doc_id", xxhash64(text_or_empty())).alias("row_key")


def _pack_with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("row"), row_key())


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows whose ``row_key`` is in ``keys``, preserving all columns."""
    return skew_join(
        _pack_with_row_key(docs), keys.select("row_key"), ["row_key"], "left_anti"
    ).select("row.*")


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per ``row_key`` in ``keys``, breaking ties by a hash of the non-text columns.

    Duplicates are combined map-side before a single shuffle, which the join then reuses.
    """
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    deduplicated = (
        _pack_with_row_key(docs)
        .groupBy("row_key")
        .agg(min_by("row", tiebreaker).alias("row"))
    )
    return deduplicated.join(keys.select("row_key"), "row_key", "left_semi").select(
        "row.*"
    )
