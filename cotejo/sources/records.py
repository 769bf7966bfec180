"""Parse tab-separated lines into typed columns, for both archived and standalone files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from cotejo.catalog import Field
from cotejo.functions.text import split_fields
from cotejo.functions.values import is_present_sql, parse_field_sql
from cotejo.operators.columns import select_once


def with_fields(lines: DataFrame) -> DataFrame:
    """Drop empty lines and split each ``line`` into a new ``fields`` array column."""
    return select_once(lines.where("line <> ''"), "*", fields=split_fields("line"))


def apply_layout(
    records: DataFrame, layout: Sequence[Field], keep_columns: Sequence[str]
) -> DataFrame:
    """Select ``keep_columns``, then map ``fields`` by position to the layout's names and types."""
    parsed_exprs = (
        f"{parse_field_sql(f'get(fields, {position})', kind)} AS `{name.replace('`', '``')}`"
        for position, (name, kind) in enumerate(layout)
    )
    return records.selectExpr(*keep_columns, *parsed_exprs)


def infer_column_types(records: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the value count and narrowest compatible ``kind`` for each non-empty ``column_no``."""
    # Every parseable number or date starts with a character that sorts before the colon.
    type_bit_sql = f"""CASE WHEN value >= ':' THEN 8
                        WHEN {parse_field_sql('value', 'long')} IS NOT NULL THEN 1
                        WHEN {parse_field_sql('value', 'number')} IS NOT NULL THEN 2
                        WHEN {parse_field_sql('value', 'date')} IS NOT NULL THEN 4 ELSE 8 END"""
    inferred_type_sql = """CASE WHEN seen = 1 THEN 'long' WHEN seen <= 3 THEN 'number'
                        WHEN seen = 4 THEN 'date' ELSE 'string' END"""
    return (
        records.selectExpr(*group_keys, "posexplode(fields) AS (position, value)")
        .where(is_present_sql("value"))
        .groupBy(*group_keys, (col("position") + 1).alias("column_no"))
        .agg(expr(f"bit_or({type_bit_sql}) AS seen"), count("*").alias("n_values"))
        .selectExpr(
            *group_keys, "column_no", f"{inferred_type_sql} AS kind", "n_values"
        )
    )
