"""Readers for packages: deliveries that arrive as gzipped tar archives of tab-separated files."""

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, try_element_at

from cotejo.catalog import CODE_PAGE, DATA_TABLES, PACKAGE, PERSON, TABLES, Field, names
from cotejo.functions.labels import explode_literals
from cotejo.functions.text import parse_header_names, split_fields
from cotejo.functions.values import is_present_sql, to_sql_literals, parse_field_sql
from cotejo.operators.columns import select_once
from cotejo.operators.joins import not_listed_in, skew_join
from cotejo.session import default_settings
from cotejo.sinks.filesystem import Folder
from cotejo.sinks.scratch import create_scratch_folder
from cotejo.sources.archives import SUMMARY, unpack
from cotejo.sources.delivery import Delivery, read_table
from cotejo.sources.files import land_files, read_files, repartition_if_needed
from cotejo.sources.records import apply_layout, with_fields

# Small row groups let many tasks read the blocks decompressed by a single task in parallel.
_STAGING_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.max": 100,
}
_STAGING_SETTINGS = {
    # The default open cost of 4 MB per file packs so few small archives into each task that the
    # Python startup overhead exceeds the cost of decompressing them.
    "spark.sql.files.openCostInBytes": "64k",
    # Limit the archive data a task holds in memory to this size, or to a single larger archive.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # One open writer per data table avoids buffering and sorting rows for the partitioned write.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}
_LINES_PER_CHUNK = 50_000
_SUMMARY_COLUMNS = ("nombre", "digest", "problem", "members", "has_strays")


def slots_of(layout: Sequence[Field]) -> list[str]:
    """Return each field's slot column in parsed rows, named by type and index, e.g. ``long_0``."""
    type_counts = Counter()
    slots = []
    for _, kind in layout:
        slots.append(f"{kind}_{type_counts[kind]}")
        type_counts[kind] += 1
    return slots


# All tables share these typed columns so that they can be parsed in a single pass.
SLOTS = {
    slot: field.kind
    for layout in TABLES.values()
    for slot, field in zip(slots_of(layout), layout)
}


def _table_filter_sql(tables: Collection[str]) -> str:
    return f"tabla IN ({to_sql_literals(tables)})"


def catalog_array(get_values: Callable[[Sequence[Field]], Sequence[str]]) -> Column:
    """Return ``get_values(layout)`` as an array per ``tabla``. Values must not contain commas."""
    cases = (
        f"WHEN '{name}' THEN '{','.join(get_values(layout))}'"
        for name, layout in TABLES.items()
    )
    return expr(f"split(CASE tabla {' '.join(cases)} END, ',')")


def _names_by_slot(layout: Sequence[Field]) -> list[str]:
    slot_to_name = dict(zip(slots_of(layout), names(layout)))
    return [slot_to_name.get(slot, "") for slot in SLOTS]


def _rebalance(unpacked: DataFrame) -> DataFrame:
    """Rebalance partitions by table and line chunk to combine small files and split large ones."""
    chunked = unpacked.withColumn(
        "stretch", expr(f"first_line_no div {_LINES_PER_CHUNK}")
    )
    return chunked.hint("rebalance", "tabla", "stretch").drop("stretch")


def _stage_by_table(df: DataFrame, scratch: Folder | None) -> tuple[DataFrame, bool]:
    """Stage rows partitioned by table. Return them and whether any came from a corrupt archive."""
    scratch = scratch or create_scratch_folder(df.sparkSession)
    path = f"{scratch.uri}/unpacked"
    with default_settings(df.sparkSession, _STAGING_SETTINGS):
        df.write.options(**_STAGING_OPTIONS).parquet(path, partitionBy="tabla")
    staged = scratch.spark.read.schema(df.schema).parquet(path)
    return (
        staged,
        not staged.where(f"{_table_filter_sql([SUMMARY])} AND has_strays").isEmpty(),
    )


@dataclass(eq=False)
class ArchivedDeliveries(Delivery):
    """A collection of archived deliveries, keyed by ``paquete_id``.

    In each readable archive, a table is read from the first regular file whose base name contains
    the table name, or is empty if none matches. Columns are mapped by position. The header, empty
    lines and lines with the wrong field count are skipped. Missing or unparseable values are null.
    """

    unpacked: DataFrame
    has_strays: bool = True
    scope: tuple[str, ...] = (PACKAGE,)

    def only(self, selected_packages: DataFrame) -> Self:
        """Filter to the packages in ``selected_packages`` and use its columns as the scope."""
        unpacked = skew_join(self.unpacked, selected_packages, [PACKAGE])
        return replace(self, unpacked=unpacked, scope=tuple(selected_packages.columns))

    @property
    def _summaries(self) -> DataFrame:
        return self.unpacked.where(_table_filter_sql([SUMMARY]))

    @property
    def _contents(self) -> DataFrame:
        if not self.has_strays:
            return self.unpacked
        return not_listed_in(
            self.unpacked, self._summaries.where("has_strays"), [PACKAGE]
        )

    def archives(self) -> DataFrame:
        """Return each archive's name, SHA-256 ``digest`` and, if unreadable, its ``problem``."""
        return self._summaries.select(*self.scope, "nombre", "digest", "problem")

    def unreadable(self) -> DataFrame:
        return self.archives().where("problem IS NOT NULL")

    def scopes(self) -> DataFrame:
        return self.archives().where("problem IS NULL").select(*self.scope)

    def manifest(self) -> DataFrame:
        """Return the status (found, missing or unreadable) and file per archive and catalog table."""
        return (
            self._summaries.withColumn("tabla", explode_literals(TABLES))
            .withColumn("member", try_element_at("members", "tabla"))
            .selectExpr(
                *self.scope,
                "tabla",
                """CASE WHEN problem IS NOT NULL THEN 'unreadable'
                        WHEN member IS NULL THEN 'missing' ELSE 'found' END AS status""",
                "member.member_path",
                "member.n_bytes",
                "coalesce(member.n_candidates, 0) AS n_candidates",
            )
        )


class ParsedPackages(ArchivedDeliveries):
    """Packages parsed into typed columns, so that reports benefit from column pruning."""

    def records(self, tables: Collection[str]) -> DataFrame:
        """Return the records of the given tables, with values in the ``SLOTS`` columns."""
        return self._contents.where(f"{_table_filter_sql(tables)} AND is_record")

    def alike(self, tables: Collection[str]) -> DataFrame:
        """Return the union of tables that share a layout, with the source table in ``tabla``."""
        layout = TABLES[next(iter(tables))]
        columns = (
            f"{slot} AS {name}" for slot, name in zip(slots_of(layout), names(layout))
        )
        return self.records(tables).selectExpr(
            *self.scope, "tabla", "line_no", *columns
        )

    def table(self, name: str) -> DataFrame:
        return self.alike([name]).drop("tabla")

    def listings(self, tables: Collection[str]) -> DataFrame:
        return self.records(tables).selectExpr(
            *self.scope, "tabla", f"long_0 AS {PERSON}"
        )

    def load_counts(self) -> DataFrame:
        """Count loaded rows, malformed lines and unparseable values per data file that has lines."""
        return (
            self._contents.where(_table_filter_sql(DATA_TABLES))
            .groupBy(*self.scope, "tabla")
            .agg(
                expr("count_if(is_record) AS n_rows"),
                expr("count_if(NOT is_record) AS n_skipped_lines"),
                expr("sum(if(is_record, n_unreadable, 0)) AS n_unreadable_values"),
            )
        )


class Packages(ArchivedDeliveries):
    """Packages as raw lines, for jobs that need the original text as well as the parsed values."""

    def staged(self, scratch: Folder | None = None) -> "Packages":
        """Extract the archives once to scratch storage, so each table can be read independently."""
        return Packages(
            *_stage_by_table(_rebalance(self.unpacked), scratch), self.scope
        )

    @contextmanager
    def while_staged(self) -> Iterator["Packages"]:
        """Context manager version of ``staged`` that deletes the scratch folder on exit."""
        with create_scratch_folder(self.unpacked.sparkSession) as scratch:
            yield self.staged(scratch)

    def parsed(
        self, scratch: Folder | None = None, *, by_header: bool = False
    ) -> ParsedPackages:
        """Extract and parse the archives in a single pass, staging the result in scratch storage.

        With ``by_header``, field names and the expected field count come from each file's header
        instead of the catalog. Duplicate names resolve to their first position, catalog columns
        missing from the file are null, and extra columns are ignored.
        """
        passthrough_columns = [*self.scope, "tabla", *_SUMMARY_COLUMNS]
        positions_sql = "transform(wanted, name -> int(array_position(given, nullif(name, ''))) - 1)"
        lines = (
            _rebalance(self.unpacked)
            .withColumns(
                {
                    "given": (
                        parse_header_names("header")
                        if by_header
                        else catalog_array(names)
                    ),
                    "wanted": catalog_array(_names_by_slot),
                }
            )
            .selectExpr("*", f"{positions_sql} AS places", "size(given) AS width")
            .selectExpr("*", r"posexplode_outer(split(text, '\n')) AS (offset, line)")
            .where("line IS DISTINCT FROM ''")
        )
        raw_exprs = {
            slot: f"get(fields, get(places, {index}))"
            for index, slot in enumerate(SLOTS)
        }
        parsed_exprs = (
            f"{parse_field_sql(raw_exprs[slot], kind)} AS {slot}"
            for slot, kind in SLOTS.items()
        )
        error_flags_sql = ", ".join(
            f"{is_present_sql(raw_exprs[slot])} AND {parse_field_sql(raw_exprs[slot], kind)} IS NULL"
            for slot, kind in SLOTS.items()
            if kind != "string"
        )
        # The SQL lambda makes codegen split this projection, which is otherwise too large to JIT.
        parsed_df = select_once(lines, "*", fields=split_fields("line")).selectExpr(
            *passthrough_columns,
            "first_line_no + offset AS line_no",
            "size(fields) = width AS is_record",
            f"size(filter(array({error_flags_sql}), flag -> flag)) AS n_unreadable",
            *parsed_exprs,
        )
        return ParsedPackages(*_stage_by_table(parsed_df, scratch), self.scope)

    @contextmanager
    def while_parsed(self, *, by_header: bool = False) -> Iterator[ParsedPackages]:
        """Context manager version of ``parsed`` that deletes the scratch folder on exit."""
        with create_scratch_folder(self.unpacked.sparkSession) as scratch:
            yield self.parsed(scratch, by_header=by_header)

    def headers(self, tables: Collection[str]) -> DataFrame:
        """Return the ``header`` of each file that has one, as trimmed, lowercase column names."""
        first_blocks = self._contents.where(
            f"{_table_filter_sql(tables)} AND first_line_no = 2"
        )
        return first_blocks.select(
            *self.scope, "tabla", parse_header_names("header").alias("header")
        )

    @cached_property
    def _all_lines(self) -> DataFrame:
        width_cases = " ".join(
            f"WHEN '{name}' THEN {len(layout)}" for name, layout in TABLES.items()
        )
        metadata_columns = [*self.scope, "tabla", "member_path", "header", "width"]
        blocks = self._contents.withColumns(
            {
                "header": parse_header_names("header"),
                "width": expr(f"CASE tabla {width_cases} END"),
            }
        )
        explode_sql = r"posexplode(split(text, '\n')) AS (offset, line)"
        lines = blocks.selectExpr(*metadata_columns, "first_line_no", explode_sql)
        return with_fields(
            lines.selectExpr(
                *metadata_columns, "first_line_no + offset AS line_no", "line"
            )
        )

    def lines(self, tables: Collection[str]) -> DataFrame:
        """Return every non-empty ``line`` after the header, with its ``line_no`` and ``fields``.

        Rows also include the file's ``member_path`` and ``header``, and the catalog's ``width``.
        """
        return self._all_lines.where(_table_filter_sql(tables))

    def records(self, tables: Collection[str]) -> DataFrame:
        """Return the ``lines`` whose field count matches the catalog."""
        return self.lines(tables).where("size(fields) = width")

    def table(self, name: str) -> DataFrame:
        return apply_layout(
            self.records([name]), TABLES[name], [*self.scope, "line_no"]
        )

    def listings(self, tables: Collection[str]) -> DataFrame:
        return apply_layout(
            self.records(tables), [Field(PERSON, "long")], [*self.scope, "tabla"]
        )


def open_packages(
    archives: DataFrame,
    tables: Collection[str] = DATA_TABLES,
    code_page: str = CODE_PAGE,
) -> Packages:
    """Open a DataFrame of archives as packages. Tables not listed in ``tables`` read as empty."""
    return Packages(unpack(archives, tables, code_page))


def read_packages(
    spark: SparkSession,
    archive_path: str,
    tables: Collection[str] = DATA_TABLES,
    code_page: str = CODE_PAGE,
) -> Packages:
    """Read packages from a folder of archives or from a single archive file."""
    return open_packages(read_files(spark, archive_path, PACKAGE), tables, code_page)


def read_stored_packages(
    spark: SparkSession, folder: str, tables: Collection[str] = DATA_TABLES
) -> Packages:
    """Read packages from the ``paquetes`` table of an input folder."""
    return open_packages(
        repartition_if_needed(read_table(spark, folder, "paquetes"), PACKAGE), tables
    )


def read_stored_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read only the ``headers`` of the data files in an input folder's packages."""
    archives = repartition_if_needed(read_table(spark, folder, "paquetes"), PACKAGE)
    unpacked = unpack(archives, DATA_TABLES, CODE_PAGE, headers_only=True)
    return Packages(unpacked, has_strays=False).headers(DATA_TABLES)


def land_stored_archives(spark: SparkSession, folder: str) -> str:
    """Write the input's ``paquetes`` table as archive files to a scratch folder; return its URI."""
    return land_files(
        read_table(spark, folder, "paquetes"), PACKAGE, create_scratch_folder(spark).uri
    )
