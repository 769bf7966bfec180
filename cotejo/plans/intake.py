"""Profile delivered archives and validate them against the catalog schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    count_distinct,
    explode,
    expr,
    posexplode,
)

from cotejo.catalog import (
    CODE_LISTS,
    DATA_TABLES,
    PACKAGE,
    PERSON,
    TABLES,
    Field,
    names,
)
from cotejo.functions.labels import explode_literals
from cotejo.functions.values import is_present_sql, to_sql_literals, parse_field_sql
from cotejo.operators.groups import keep_first, union_by_name
from cotejo.operators.joins import expanded_join, not_listed_in, drop_null_keys
from cotejo.sources.delivery import Delivery
from cotejo.sources.packages import (
    SLOTS,
    Packages,
    ParsedPackages,
    catalog_array,
    slots_of,
    read_stored_headers,
    read_stored_packages,
)
from cotejo.sources.records import apply_layout, infer_column_types

FILE_KEY = (PACKAGE, "tabla")

_PARSE_ERRORS_BY_TYPE = {
    "long": "bad_integer",
    "date": "bad_date",
    "number": "bad_number",
}


def union_raw_records(packages: Packages) -> DataFrame:
    """Union the records of all data tables into a common schema with pipe-delimited fields."""
    fields_sql = f"transform(fields, field -> {parse_field_sql('field', 'string')})"
    return packages.records(DATA_TABLES).selectExpr(
        *FILE_KEY,
        "member_path",
        "line_no",
        f"{parse_field_sql('get(fields, 0)', 'long')} AS {PERSON}",
        f"array_join({fields_sql}, '|', '') AS fields_text",
    )


def findings(packages: Packages) -> DataFrame:
    """Report lines skipped for a wrong field count and unparseable values loaded as null."""

    def finding_sql(column: str, problem: str, raw_sql: str) -> str:
        return f"struct('{column}' AS column_name, '{problem}' AS problem, {raw_sql} AS raw_text)"

    def validate_field_sql(position: int, field: Field) -> str:
        raw_sql = f"get(fields, {position})"
        is_invalid = f"{is_present_sql(raw_sql)} AND {parse_field_sql(raw_sql, field.kind)} IS NULL"
        return f"if({is_invalid}, {finding_sql(field.name, _PARSE_ERRORS_BY_TYPE[field.kind], raw_sql)}, NULL)"

    cases = [
        f"WHEN size(fields) <> width THEN array({finding_sql('*', 'field_count', 'line')})"
    ]
    for table, layout in DATA_TABLES.items():
        checks = (
            validate_field_sql(*item)
            for item in enumerate(layout)
            if item[1].kind in _PARSE_ERRORS_BY_TYPE
        )
        cases.append(f"WHEN tabla = '{table}' THEN array({', '.join(checks)})")
    errors_sql = f"inline(array_compact(CASE {' '.join(cases)} END))"
    return packages.lines(DATA_TABLES).selectExpr(*FILE_KEY, "line_no", errors_sql)


def find_empty_tables(packages: Packages) -> DataFrame:
    """Return the data tables in readable archives that load no rows, with the ``reason``."""
    manifest = packages.manifest().where("status <> 'unreadable'")
    data_files = manifest.where(col("tabla").isin(*DATA_TABLES))
    return not_listed_in(
        data_files, packages.records(DATA_TABLES), FILE_KEY
    ).selectExpr(
        *FILE_KEY,
        """CASE WHEN status = 'missing' THEN 'no_file' WHEN n_bytes = 0 THEN 'empty_file'
                ELSE 'no_valid_line' END AS reason""",
    )


def compute_table_sizes(deliveries: Delivery) -> DataFrame:
    """Count the rows, distinct people and non-null values in each delivery's 14 data tables."""
    group_keys = [*deliveries.scope, "tabla"]
    rows = union_by_name(
        *(
            deliveries.table(name).selectExpr(
                *deliveries.person,
                f"'{name}' AS tabla",
                " + ".join(f"int({column} IS NOT NULL)" for column in names(layout))
                + " AS filled",
            )
            for name, layout in DATA_TABLES.items()
        )
    )
    placeholder_rows = deliveries.scopes().withColumn(
        "tabla", explode_literals(DATA_TABLES)
    )
    return (
        union_by_name(rows, placeholder_rows)
        .groupBy(*group_keys)
        .agg(
            count("filled").alias("n_rows"),
            count_distinct(PERSON).alias("n_people"),
            expr("coalesce(sum(filled), 0) AS n_values"),
        )
    )


def profile_catalog_columns(packages: ParsedPackages) -> DataFrame:
    """Count rows and non-null values per catalog column and readable archive in a single pass."""
    placeholder_rows = packages.scopes().withColumn(
        "tabla", explode_literals(DATA_TABLES)
    )
    slot_counts_sql = ", ".join(f"'{slot}', count({slot})" for slot in SLOTS)
    return (
        union_by_name(packages.records(DATA_TABLES), placeholder_rows)
        .groupBy(*FILE_KEY)
        .agg(
            count("line_no").alias("n_rows"), expr(f"map({slot_counts_sql}) AS filled")
        )
        .withColumns(
            {
                "kinds": catalog_array(lambda layout: [field.kind for field in layout]),
                "slots": catalog_array(slots_of),
            }
        )
        .select("*", posexplode(catalog_array(names)).alias("position", "column_name"))
        .selectExpr(
            *FILE_KEY,
            "column_name",
            "position + 1 AS column_no",
            "kinds[position] AS column_type",
            "n_rows",
            "filled[slots[position]] AS n_filled",
        )
    )


def infer_file_column_types(packages: Packages) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file's header."""
    header_columns = (
        packages.headers(DATA_TABLES)
        .selectExpr(*FILE_KEY, "posexplode(header) AS (position, column_name)")
        .selectExpr(*FILE_KEY, "position + 1 AS column_no", "column_name")
    )
    inferred_types = infer_column_types(
        packages.lines(DATA_TABLES).where("size(fields) = size(header)"), FILE_KEY
    )
    return expanded_join(
        header_columns, inferred_types, [*FILE_KEY, "column_no"], "left"
    ).selectExpr(
        *header_columns.columns,
        "if(kind = 'number', 'double', coalesce(kind, 'empty')) AS inferred_type",
        "coalesce(n_values, 0) AS n_values",
    )


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Return the columns added, dropped or moved in each file's header relative to the catalog."""
    return (
        headers.withColumn("expected", catalog_array(names))
        .where("header <> expected")
        .withColumn("column_name", explode(array_union("header", "expected")))
        .withColumns(
            {
                "file_position": expr(
                    "nullif(int(array_position(header, column_name)), 0)"
                ),
                "catalog_position": expr(
                    "nullif(int(array_position(expected, column_name)), 0)"
                ),
            }
        )
        .where("file_position IS DISTINCT FROM catalog_position")
        .selectExpr(
            *FILE_KEY,
            "column_name",
            """CASE WHEN catalog_position IS NULL THEN 'added'
                    WHEN file_position IS NULL THEN 'dropped' ELSE 'moved' END AS change_type""",
            "file_position",
            "catalog_position",
        )
    )


def read_by_header(
    packages: Packages, table: str, retired: Sequence[Field] = ()
) -> DataFrame:
    """Read a table, resolving columns by header name so that old and new layouts load together.

    ``retired`` columns are appended after the catalog columns. Columns missing from a file are null.
    """
    layout = [*TABLES[table], *retired]
    reorder_sql = f"""transform(
        array({to_sql_literals(names(layout))}),
        name -> get(fields, int(array_position(header, name)) - 1))"""
    records = packages.lines([table]).where("size(fields) = size(header)")
    return apply_layout(
        records.withColumn("fields", expr(reorder_sql)), layout, [PACKAGE, "line_no"]
    )


def package_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the catalog tables found in or missing from each archive, and any unreadable archives."""
    return read_stored_packages(spark, folder, tables=()).manifest()


def package_code_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the 19 code lists of every archive into one table."""
    return read_stored_packages(spark, folder, CODE_LISTS).parsed().alike(CODE_LISTS)


def package_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report row counts, column types and non-null counts for each delivery's data tables."""
    return profile_catalog_columns(read_stored_packages(spark, folder).parsed())


def package_inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer column types separately for each delivered file to expose type drift."""
    return infer_file_column_types(read_stored_packages(spark, folder).staged())


def package_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare delivered headers with the catalog and report added, dropped and moved columns."""
    return detect_header_drift(read_stored_headers(spark, folder))


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file selected per archive and table, with the number of ignored candidates."""
    found_files = package_manifest(spark, folder).where("status = 'found'")
    return found_files.selectExpr(
        *FILE_KEY, "member_path", "n_candidates - 1 AS n_shadowed"
    )


def header_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """List each table's distinct header layouts and key columns, ignoring case and padding."""
    return (
        read_stored_headers(spark, folder)
        .selectExpr(
            "tabla",
            "header[0] AS key_column",
            "array_join(header, ',') AS column_names",
        )
        .groupBy("tabla", "key_column", "column_names")
        .agg(count("*").alias("n_deliveries"))
    )


def tables_read_as_empty(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables that load no rows and why. Reports treat them as having no matches."""
    return find_empty_tables(read_stored_packages(spark, folder).staged())


def consolidated_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate codes across archives, keeping the description used by the most deliveries."""
    code_key = ["tabla", "codigo"]
    description_counts = (
        drop_null_keys(package_code_tables(spark, folder), "codigo")
        .groupBy(*code_key, "descripcion")
        .agg(count_distinct(PACKAGE).alias("n_deliveries"))
    )
    return keep_first(
        description_counts,
        code_key,
        "struct(isnull(descripcion), -n_deliveries, descripcion)",
    )
