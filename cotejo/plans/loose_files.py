"""Read and profile the standalone files that accompany the national roster."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    regexp_extract_all,
    size,
    when,
)

from cotejo.catalog import CODE_PAGE, DATA_TABLES, Field
from cotejo.functions.values import as_date, is_present_sql, parse_field_sql
from cotejo.operators.joins import drop_null_keys
from cotejo.operators.profile import profile
from cotejo.sinks.scratch import materialize
from cotejo.sources.loose import (
    FILE,
    POSITION,
    data_lines,
    land_stored_files,
    read_fixed_width,
    read_key_lists,
    read_lines,
    read_numbered_lines,
    read_tsv,
    read_tsv_inferred,
)

log = logging.getLogger(__name__)

ROSTER = DATA_TABLES["B00"]


def profile_tsv(
    spark: SparkSession, folder: str, layout: Sequence[Field]
) -> tuple[DataFrame, int]:
    """Count non-null and unparseable values per declared column, and malformed lines skipped."""
    lines = data_lines(read_numbered_lines(spark, folder), layout)
    column_stats = []
    for position, (name, field_type) in enumerate(layout):
        field_sql = f"get(record, {position})"
        non_null_count = f"count({parse_field_sql(field_sql, field_type)})"
        invalid_count = (
            "0L"
            if field_type == "string"
            else f"count_if({is_present_sql(field_sql)}) - {non_null_count}"
        )
        column_stats.append(
            f"""struct(
            '{name}' AS column_name, {position + 1} AS column_no, '{field_type}' AS column_type,
            count(record) AS n_rows, {non_null_count} AS n_filled, {invalid_count} AS n_unreadable)"""
        )
    valid_record = when(size("fields") == len(layout), col("fields"))
    counts = materialize(
        lines.select(valid_record.alias("record")).selectExpr(
            f"array({', '.join(column_stats)}) AS columns",
            "count_if(record IS NULL) AS n_skipped",
        )
    )
    return (
        counts.selectExpr("inline(columns)"),
        counts.select("n_skipped").first().n_skipped,
    )


def loose_roster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all standalone roster extracts as one dataset, using the declared schema."""
    column_stats, n_skipped = profile_tsv(
        spark, land_stored_files(spark, folder, "b00"), ROSTER
    )
    if n_skipped:
        log.warning(
            "skipped %d roster lines without exactly %d fields", n_skipped, len(ROSTER)
        )
    return column_stats


def roster_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the standalone roster extracts with the declared schema."""
    return read_tsv(spark, land_stored_files(spark, folder, "b00"), ROSTER).rows


def roster_extracts_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read the standalone roster extracts with column names from the header and inferred types."""
    return read_tsv_inferred(spark, land_stored_files(spark, folder, "b00")).rows


def headerless_roster_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the headerless roster extracts, tolerating a header included by mistake."""
    extracts_dir = land_stored_files(spark, folder, "b00_sin_titulo")
    return read_tsv(spark, extracts_dir, ROSTER, header=False).rows


def fixed_width_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the submitted fixed-width forms into their 38 fields."""
    return read_fixed_width(spark, land_stored_files(spark, folder, "envio"))


def active_list_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tax IDs from the active lists, ignoring any other columns."""
    return read_key_lists(spark, land_stored_files(spark, folder, "cuits"))


def headerless_roster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the headerless roster extracts."""
    return profile(headerless_roster_extracts(spark, folder).drop(*POSITION))


def submitted_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Read the submitted forms with the roster's types for comparison with the returned roster."""
    iso_date_sql = (
        "regexp_replace(fnac_orig, '^([0-9]{4})([0-9]{2})([0-9]{2})$', '$1-$2-$3')"
    )
    return fixed_width_scan(spark, folder).withColumn(
        "fnac_orig", as_date(iso_date_sql)
    )


def submission_characters(spark: SparkSession, folder: str) -> DataFrame:
    """Count non-ASCII characters in the submitted forms; unexpected ones indicate a wrong encoding."""
    lines = read_lines(spark, land_stored_files(spark, folder, "envio"), CODE_PAGE)
    non_ascii_chars = regexp_extract_all("line", lit(r"\P{ASCII}"), 0)
    return (
        lines.select(FILE, explode(non_ascii_chars).alias("character"))
        .groupBy("character")
        .agg(count("*").alias("n_uses"), count_distinct(FILE).alias("n_files"))
    )


def merged_active_list(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the parseable tax IDs in the active lists, with line and file counts per ID."""
    return (
        drop_null_keys(active_list_scan(spark, folder), "cuit")
        .groupBy("cuit")
        .agg(count("*").alias("n_lines"), count_distinct(FILE).alias("n_files"))
    )
