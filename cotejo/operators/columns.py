"""Column projection helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def select_once(
    df: DataFrame, *passthrough_cols: str, **computed_cols: Column
) -> DataFrame:
    """Select ``passthrough_cols`` and expensive ``computed_cols``, evaluating each once per row.

    Predicate pushdown duplicates a projection's expressions; using a generator prevents that.
    """
    computed_struct = struct(
        *(expr.alias(name) for name, expr in computed_cols.items())
    )
    return df.select(*passthrough_cols, inline(array(computed_struct)))
