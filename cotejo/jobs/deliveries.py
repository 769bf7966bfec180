"""Jobs that process a folder of archives into per-delivery outputs.

All archives are processed in one query plan, and every output row includes its ``paquete_id``. In
addition to its reports, each job publishes ``archives`` (with the error for any unreadable archive)
and, if it loads typed tables, a ``manifest`` and ``load_counts``. Rerunning a job overwrites the
outputs of the deliveries in its input and leaves the others unchanged.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.catalog import CODE_PAGE, DATA_TABLES, PACKAGE, Field
from cotejo.plans import coverage, holdings, intake, screening
from cotejo.rules import CURRENT_LIMITS, LEGACY_LIMITS, Limits
from cotejo.sinks.scratch import materialize, create_scratch_folder
from cotejo.sinks.store import Store, replace_listed, create_scratch_store, upsert
from cotejo.sources.delivery import Delivery, read_table
from cotejo.sources.loaded import LoadedDeliveries
from cotejo.sources.loose import read_key_lists
from cotejo.sources.packages import (
    ArchivedDeliveries,
    ParsedPackages,
    land_stored_archives,
    read_packages,
)

log = logging.getLogger(__name__)

ARCHIVES = "archives"


def _publish(
    output: Store,
    packages: ArchivedDeliveries,
    tables: Mapping[str, DataFrame],
    coverage_df: DataFrame | None = None,
) -> None:
    """Overwrite the packages' rows in ``tables`` and, given ``coverage_df``, their coverage TSV."""
    changes = {
        name: replace_listed(df, [PACKAGE], ARCHIVES) for name, df in tables.items()
    }
    if coverage_df is not None:
        sorted_df = coverage.sort_for_display(coverage_df, [PACKAGE])
        changes["coverage_tsv"] = replace_listed(
            sorted_df, [PACKAGE], ARCHIVES, as_tsv=True
        )
    output.commit(changes | {ARCHIVES: upsert(packages.archives(), [PACKAGE])})
    if unreadable_count := packages.unreadable().count():
        log.warning(
            "%d archives could not be read; see %s",
            unreadable_count,
            output.paths(ARCHIVES)[0],
        )


def _build_load_reports(packages: ParsedPackages) -> dict[str, DataFrame]:
    return {"manifest": packages.manifest(), "load_counts": packages.load_counts()}


def _build_detail_reports(packages: Delivery, limits: Limits) -> dict[str, DataFrame]:
    return {
        "multi_vehicle_owners": holdings.vehicles_over_limit(packages, limits.vehicles),
        "multi_property_owners": holdings.properties_over_limit(
            packages, limits.properties
        ),
    }


def get_typed_tables(packages: Delivery) -> dict[str, DataFrame]:
    """Return the 14 data tables, keyed by lowercase table name."""
    return {name.lower(): packages.table(name) for name in DATA_TABLES}


def evaluate(
    archive_folder: str,
    output: Store,
    limits: Limits = CURRENT_LIMITS,
    code_page: str = CODE_PAGE,
) -> None:
    """Run the standard evaluation: screening, vehicle and property details, and a coverage TSV."""
    archives = read_packages(output.spark, archive_folder, code_page=code_page)
    with archives.while_parsed() as packages:
        reports = {"eligibility_screen": screening.screen(packages, limits)}
        reports |= _build_detail_reports(packages, limits) | _build_load_reports(
            packages
        )
        _publish(output, packages, reports, coverage.compute_coverage_by_area(packages))


def evaluate_by_header(
    archive_folder: str,
    output: Store,
    limits: Limits = CURRENT_LIMITS,
    code_page: str = CODE_PAGE,
) -> None:
    """Run the standard evaluation, parsing each file by its header to keep rows in old layouts.

    Also writes ``reasons``: each person's rule violations and vehicle and PNC records.
    """
    archives = read_packages(output.spark, archive_folder, code_page=code_page)
    with archives.while_parsed(by_header=True) as packages:
        reports = {
            "eligibility_screen": screening.screen(packages, limits),
            "coverage_by_area": coverage.compute_coverage_by_area(packages),
            "reasons": screening.reasons(packages, limits),
        }
        _publish(
            output,
            packages,
            reports
            | _build_detail_reports(packages, limits)
            | _build_load_reports(packages),
        )


def summarize(
    archive_folder: str,
    output: Store,
    limits: Limits = LEGACY_LIMITS,
    active_lists: str | None = None,
    code_page: str = CODE_PAGE,
) -> None:
    """Publish a summary: a data profile, coverage by raw sex code and the earlier screening variant.

    Given an ``active_lists`` file or folder, also computes coverage against its tax ids.
    """
    with create_scratch_folder(output.spark) as scratch_dir:
        packages = read_packages(
            output.spark, archive_folder, code_page=code_page
        ).parsed(scratch_dir)
        coverage_df = materialize(
            coverage.compute_coverage_by_area(packages, raw_sex=True), scratch_dir
        )
        reports = {
            "profile": intake.profile_catalog_columns(packages),
            "coverage_by_area_raw_sex": coverage_df,
            "eligibility_screen_early": screening.screen(
                packages, limits, show_death_date=False
            ),
            **_build_detail_reports(packages, limits),
        }
        if active_lists:
            tax_ids_df = read_key_lists(output.spark, active_lists)
            reports["active_coverage"] = coverage.compute_active_list_coverage(
                packages, tax_ids_df
            )
        _publish(output, packages, reports | _build_load_reports(packages), coverage_df)


def cover_active(
    archive_folder: str,
    receipts: DataFrame,
    active_lists: DataFrame,
    output: Store,
    code_page: str = CODE_PAGE,
) -> None:
    """Publish coverage per delivery and province, with matches against its office's active list.

    ``receipts`` maps each ``paquete_id`` to its ``oficina``, and ``active_lists`` holds the ``cuit``
    entries of each ``oficina``. A delivery without a receipt or a list has no matches.
    """
    table_names = ["B00", *coverage.REGISTRIES.values()]
    with read_packages(
        output.spark, archive_folder, table_names, code_page
    ).while_staged() as packages:
        package_offices_df = receipts.groupBy(PACKAGE).agg(
            F.min("oficina").alias("oficina")
        )
        report_df = coverage.compute_office_list_coverage(
            packages, package_offices_df, active_lists
        )
        _publish(
            output,
            packages,
            {"active_coverage": report_df, "unreadable": packages.unreadable()},
        )


def evaluate_first_records(
    archive_folder: str,
    output: Store,
    limits: Limits = CURRENT_LIMITS,
    code_page: str = CODE_PAGE,
) -> None:
    """Run the legacy evaluation: first-record screening, both detail reports and all data tables."""
    archives = read_packages(output.spark, archive_folder, code_page=code_page)
    with archives.while_parsed() as packages:
        reports = {
            "eligibility_screen_first_record": screening.screen_first_records(
                packages, limits
            ),
            "multi_vehicle_owners_all_rows": holdings.vehicles_over_limit(
                packages, limits.vehicles, count_unplated=True
            ),
            "multi_property_owners": holdings.properties_over_limit(
                packages, limits.properties
            ),
        }
        _publish(
            output,
            packages,
            reports | _build_load_reports(packages) | get_typed_tables(packages),
        )


def dump_tables(archive_folder: str, output: Store, code_page: str = CODE_PAGE) -> None:
    """Convert the archives into 14 typed tables that keep each row's delivery and line number."""
    archives = read_packages(output.spark, archive_folder, code_page=code_page)
    with archives.while_parsed() as packages:
        _publish(
            output, packages, _build_load_reports(packages) | get_typed_tables(packages)
        )


def read_dumped_deliveries(output: Store) -> Delivery:
    """Read the deliveries written by ``dump_tables``, so reports need not decompress them again."""
    return LoadedDeliveries(
        output, output.read(ARCHIVES).where("problem IS NULL").select(PACKAGE)
    )


def quarantine(archive_folder: str, output: Store, code_page: str = CODE_PAGE) -> None:
    """Quarantine ragged rows and unparseable values, and list unreadable archives separately."""
    archives = read_packages(output.spark, archive_folder, code_page=code_page)
    with archives.while_staged() as packages:
        tables = {
            "quarantine": intake.findings(packages),
            "unreadable": packages.unreadable(),
        }
        _publish(output, packages, tables)


def merge_vehicle_layouts(
    archive_folder: str, output: Store, code_page: str = CODE_PAGE
) -> None:
    """Load vehicle files in the old and current layouts into one table, keeping ``modelo``."""
    table_name = "PADRON_AUTOMOTORES"
    with read_packages(
        output.spark, archive_folder, [table_name], code_page
    ).while_staged() as packages:
        vehicles_df = intake.read_by_header(
            packages, table_name, retired=[Field("modelo")]
        )
        _publish(output, packages, {"vehicles": vehicles_df})


def scan_raw_records(
    archive_folder: str, output: Store, code_page: str = CODE_PAGE
) -> DataFrame:
    """Return the raw records of all data tables and list unreadable archives in ``output``."""
    packages = read_packages(output.spark, archive_folder, code_page=code_page).staged()
    _publish(output, packages, {"unreadable": packages.unreadable()})
    return intake.union_raw_records(packages)


def package_evaluation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the stored archives and return the published screening reports."""
    output = create_scratch_store(spark)
    evaluate(land_stored_archives(spark, folder), output)
    return output.read("eligibility_screen")


def package_screen_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the stored archives with header-based parsing and return the ``reasons`` report."""
    output = create_scratch_store(spark)
    evaluate_by_header(land_stored_archives(spark, folder), output)
    return output.read("reasons")


def package_active_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Match each stored archive against its office's active list and return the coverage reports."""
    output = create_scratch_store(spark)
    receipts, active_lists = (
        read_table(spark, folder, name) for name in ("paquetes", "cuits_oficinas")
    )
    cover_active(land_stored_archives(spark, folder), receipts, active_lists, output)
    return output.read("active_coverage")


def package_summary_run(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the stored archives and return the published coverage reports."""
    output = create_scratch_store(spark)
    summarize(land_stored_archives(spark, folder), output)
    return output.read("coverage_by_area_raw_sex")


def package_legacy_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the legacy evaluation on the stored archives and return the published screening report."""
    output = create_scratch_store(spark)
    evaluate_first_records(land_stored_archives(spark, folder), output)
    return output.read("eligibility_screen_first_record")


def package_table_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the stored archives into typed tables and return the table sizes per delivery."""
    output = create_scratch_store(spark)
    dump_tables(land_stored_archives(spark, folder), output)
    return intake.compute_table_sizes(read_dumped_deliveries(output))


def dumped_job_records(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the stored archives into typed tables and read back the employment records."""
    output = create_scratch_store(spark)
    dump_tables(land_stored_archives(spark, folder), output)
    return read_dumped_deliveries(output).jobs


def package_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the stored archives and return the quarantine table."""
    output = create_scratch_store(spark)
    quarantine(land_stored_archives(spark, folder), output)
    return output.read("quarantine")


def package_vehicle_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored archives' vehicle files in either layout and return the merged table."""
    output = create_scratch_store(spark)
    merge_vehicle_layouts(land_stored_archives(spark, folder), output)
    return output.read("vehicles")


def package_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decoded records of all data tables in the stored archives, with line numbers."""
    return scan_raw_records(
        land_stored_archives(spark, folder), create_scratch_store(spark)
    )
