"""Column profiling."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StructField


def _non_null_count_sql(field: StructField) -> str:
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return (
        f"count(nanvl(`{field.name}`, NULL))" if is_float else f"count(`{field.name}`)"
    )


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and count of non-null, non-NaN values.

    Scans the data once and shuffles only one row of counts per task.
    """
    stats_sql = ", ".join(
        f"""struct('{field.name}' AS column_name, {position} AS column_no,
                   '{field.dataType.typeName()}' AS column_type,
                   count(*) AS n_rows, {_non_null_count_sql(field)} AS n_filled)"""
        for position, field in enumerate(df.schema, start=1)
    )
    return df.selectExpr(f"array({stats_sql}) AS columns").selectExpr("inline(columns)")
