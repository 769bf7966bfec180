"""Per-group operators. All aggregate before the shuffle, so no task holds a whole group."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit, pmod, spark_partition_id

from cotejo.operators.joins import skew_join, drop_null_keys

TOTAL = "TOTAL"


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Unioning registries and aggregating once replaces a chain of joins, which would fan out to the
    product of each person's record counts.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_by_key(
    dfs_by_name: Mapping[str, DataFrame], key: Sequence[str]
) -> DataFrame:
    """Count rows per non-null key, with one count column named after each DataFrame."""
    tagged_dfs = (
        df.selectExpr(*key, f"true AS {name}") for name, df in dfs_by_name.items()
    )
    counts = (count(name).alias(name) for name in dfs_by_name)
    return drop_null_keys(union_by_name(*tagged_dfs), *key).groupBy(*key).agg(*counts)


def filter_groups(df: DataFrame, key: Sequence[str], having: Column) -> DataFrame:
    """Return all rows of the groups that satisfy an aggregate condition, excluding null keys."""
    matching_keys = df.groupBy(*key).agg(having.alias("_passes")).where("_passes")
    return skew_join(df, matching_keys, key, "left_semi")


def _select_row_per_key(
    df: DataFrame, key: Sequence[str], agg_fn: str, order_by: str
) -> DataFrame:
    value_cols = ", ".join(f"`{column}`" for column in df.columns if column not in key)
    deduped = df.groupBy(*key).agg(
        expr(f"{agg_fn}(struct({value_cols}), {order_by}) AS _chosen")
    )
    return deduped.select(*key, "_chosen.*").selectExpr(
        *(f"`{name}`" for name in df.columns)
    )


def keep_first(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest ``order_by`` value.

    ``order_by`` is a column name or SQL expression. Null is treated as a regular key value.
    """
    return _select_row_per_key(df, key, "min_by", order_by)


def keep_last(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the largest ``order_by`` value.

    ``order_by`` is a column name or SQL expression. Null is treated as a regular key value.
    """
    return _select_row_per_key(df, key, "max_by", order_by)


def sums(columns: Sequence[str]) -> list[Column]:
    """Build a sum expression for each column, keeping its name and defaulting to 0."""
    return [expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]


def append_total_row(
    report: DataFrame,
    label_col: str,
    count_cols: Sequence[str],
    per: DataFrame | None = None,
) -> DataFrame:
    """Append a row with TOTAL in ``label_col`` and the sum of each of the ``count_cols``.

    If ``per`` is given, append one total for each of its rows, even those absent from the report.
    """
    grouped = (
        report.groupBy()
        if per is None
        else union_by_name(report, per).groupBy(*per.columns)
    )
    return union_by_name(
        report, grouped.agg(*sums(count_cols)).withColumn(label_col, lit(TOTAL))
    )


def sort_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sort by key and ``line_no``, then drop ``line_no``.

    The line number lets the range partitioner split a hot key across partitions, even when its
    records are identical.
    """
    return df.orderBy(*key, "line_no").drop("line_no")


def sketch_merge_salt(n_buckets: int = 512) -> Column:
    """Return a salt to group by so that per-task sketches are merged in two stages, not one."""
    return pmod(spark_partition_id(), lit(n_buckets))
