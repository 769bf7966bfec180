"""Skew-tolerant equi-joins that spread a hot key across many tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def drop_null_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Drop rows with a null in any key column."""
    return rows.where(" AND ".join(f"{column} IS NOT NULL" for column in key))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join whose skewed partitions are split at runtime.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream depends on the join's partitioning. A plain join against a
    per-key aggregate fails the first condition, and a plain join followed by a groupBy fails the
    second, so either leaves a hot key in one task. A null-safe join is partitioned on derived keys
    and meets both conditions.

    Spark still decides whether to broadcast a side based on its own size estimate.
    """
    if not match_nulls:
        right = drop_null_keys(right, *key)
        if how in ("inner", "left_semi"):
            left = drop_null_keys(left, *key)
    aliases = {column: f"_right_{column}" for column in key}
    join_condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(join_condition), how)
    return joined.drop(*aliases.values())


def expanded_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a ``skew_join`` on exploded rows, forcing a sort-merge join to prevent a broadcast.

    Spark's size estimate ignores the rows a generator adds, so its broadcast check is unreliable.
    """
    return skew_join(left, right.hint("merge"), key, how)


def listed_in(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other`` (semi join), preserving their multiplicity."""
    return skew_join(rows, other.select(*key).distinct(), key, "left_semi")


def not_listed_in(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``other`` (anti join), including rows with a null key."""
    return skew_join(rows, other.select(*key).distinct(), key, "left_anti")


def flag_listed(
    rows: DataFrame, other: DataFrame, key: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``other``."""
    flagged_keys = other.select(*key).distinct().withColumn(flag, lit(True))
    return skew_join(rows, flagged_keys, key, "left").fillna({flag: False})
