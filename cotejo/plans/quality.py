"""Data quality checks to run on an unpacked delivery before relying on its reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from cotejo.catalog import CODE_LIST_BY_COLUMN, PERSON
from cotejo.functions.labels import explode_literals
from cotejo.functions.text import concat_escaped
from cotejo.operators.groups import sketch_merge_salt, union_by_name
from cotejo.operators.joins import not_listed_in, drop_null_keys
from cotejo.operators.profile import profile
from cotejo.sources.delivery import StoredDelivery

_RECORD_TABLES = (
    "empleo_dependiente",
    "beneficios",
    "padron_automotores",
    "inmuebles",
    "personas_juridicas",
)
REGISTRY_TABLES = (*_RECORD_TABLES, "fallecidos")
PERSON_TABLES = ("b00", "datos", *REGISTRY_TABLES)


def _union_tagged_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged_tables = (
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in tables.items()
    )
    return union_by_name(*tagged_tables)


def profile_tables(delivery: StoredDelivery) -> DataFrame:
    """Return the type, row count and non-null count of every stored column."""
    return _union_tagged_tables(
        {name: profile(delivery.stored(name)) for name in PERSON_TABLES}
    )


def _pack_string_columns(records: DataFrame) -> DataFrame:
    """Concatenate the string columns into one while preserving row distinctness.

    A shuffle uses 8 bytes per column plus string padding, which exceeds the size of short codes.
    """
    string_columns = [name for name, dtype in records.dtypes if dtype == "string"]
    return records.withColumn("_texts", concat_escaped(string_columns)).drop(
        *string_columns
    )


def audit_keys(delivery: StoredDelivery) -> DataFrame:
    """Count null keys, duplicate records, orphan keys and the maximum rows per key in each table.

    Only the duplicate count needs full records. All other metrics use just the key column.
    """

    def mark_distinct_records(name: str) -> DataFrame:
        records = delivery.stored(name).drop("line_no")
        return _pack_string_columns(records).distinct().selectExpr("1 AS n_distinct")

    has_key = f"{PERSON} IS NOT NULL"
    distinct_markers = _union_tagged_tables(
        {name: mark_distinct_records(name) for name in PERSON_TABLES}
    )
    key_counts = (
        _union_tagged_tables(
            {name: delivery.stored(name).select(PERSON) for name in PERSON_TABLES}
        )
        .groupBy(PERSON)
        .agg(
            *(
                expr(f"count_if(table_name = '{name}') AS {name}")
                for name in PERSON_TABLES
            )
        )
        .withColumns({"on_roster": expr("b00 > 0"), "identified": expr("datos > 0")})
        .unpivot(
            [PERSON, "on_roster", "identified"], list(PERSON_TABLES), "table_name", "n"
        )
        .where("n > 0")
    )
    # Add a zero-count placeholder row per table so that empty tables are also reported.
    placeholder_rows = delivery.spark.range(1).select(
        explode_literals(PERSON_TABLES).alias("table_name"),
        expr("0 AS n"),
        expr("0 AS n_distinct"),
    )
    return (
        union_by_name(key_counts, distinct_markers, placeholder_rows)
        .groupBy("table_name")
        .agg(
            expr("sum(n) AS n_rows"),
            expr(f"sum(if({has_key}, 0, n)) AS n_null_key"),
            expr("sum(n) - sum(n_distinct) AS n_repeated"),
            expr(f"count({PERSON}) AS n_people"),
            expr(f"count_if({has_key} AND NOT on_roster) AS n_not_on_roster"),
            expr(f"count_if({has_key} AND NOT identified) AS n_without_identity"),
            expr(f"max(if({has_key}, n, 0)) AS max_rows_per_person"),
        )
    )


def find_unknown_codes(delivery: StoredDelivery) -> DataFrame:
    """Return registry codes missing from their code list, with row and person counts."""

    def unpivot_codes(name: str) -> DataFrame:
        records = delivery.stored(name)
        structs_sql = ", ".join(
            f"struct('{column}' AS column_name, '{code_list}' AS tabla, {column} AS codigo)"
            for column, code_list in CODE_LIST_BY_COLUMN.items()
            if column in records.columns
        )
        return records.selectExpr(PERSON, f"inline(array({structs_sql}))")

    used_codes = drop_null_keys(
        _union_tagged_tables({name: unpivot_codes(name) for name in REGISTRY_TABLES}),
        "codigo",
    )
    return (
        not_listed_in(used_codes, delivery.code_lists, ["tabla", "codigo"])
        .groupBy("table_name", "column_name", "codigo")
        .agg(count("*").alias("n_rows"), count_distinct(PERSON).alias("n_people"))
    )


def find_hot_keys(delivery: StoredDelivery, min_share: float = 0.005) -> DataFrame:
    """Return all IDs with at least ``min_share`` of a registry's rows, and none below half that.

    Each task builds a frequent-items sketch per table to avoid shuffling IDs. A sketch tracking m
    items has an error of at most 3.5 / m of the row count, here under a tenth of ``min_share``.
    The filter threshold is midway between the two bounds.
    """
    max_items_tracked = int(40 / min_share)
    person_ids = _union_tagged_tables(
        {name: delivery.stored(name).select(PERSON) for name in _RECORD_TABLES}
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {int(2 / min_share)})"
    return (
        drop_null_keys(person_ids, PERSON)
        .withColumn("lane", sketch_merge_salt())
        .groupBy("table_name", "lane")
        .agg(
            expr(f"approx_top_k_accumulate({PERSON}, {max_items_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        .groupBy("table_name")
        .agg(expr(top_k_sql).alias("top"), F.sum("n").alias("n_keyed"))
        .selectExpr("table_name", f"inline(top) AS ({PERSON}, approx_rows)", "n_keyed")
        .where(col("approx_rows") >= col("n_keyed") * (0.75 * min_share))
    )


def registry_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report row counts, column types and non-null counts for an unpacked delivery's tables."""
    return profile_tables(StoredDelivery(spark, folder))


def registry_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each table for null person keys, duplicate records, orphan keys and key skew."""
    return audit_keys(StoredDelivery(spark, folder))


def unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Report codes used in the registries but missing from the delivered code lists."""
    return find_unknown_codes(StoredDelivery(spark, folder))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report hot keys: catch-all person IDs with a disproportionate share of a registry's rows."""
    return find_hot_keys(StoredDelivery(spark, folder))
