"""Jobs that publish the reports for one large unpacked delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from cotejo.catalog import PERSON
from cotejo.operators.groups import union_by_name
from cotejo.plans import coverage, holdings, screening
from cotejo.rules import CURRENT_LIMITS, Limits
from cotejo.sinks.scratch import materialize, create_scratch_folder
from cotejo.sinks.store import Change, Store, replace, create_scratch_store
from cotejo.sinks.tsv import read_written_records
from cotejo.sources.delivery import StoredDelivery

COVERAGE_TSV = "coverage_tsv"


def _build_index_entry(name: str, report_df: DataFrame) -> DataFrame:
    # The appended TOTAL row is a sum, so max() finds it even if a province is also named TOTAL.
    people_count = (
        count_distinct(PERSON) if PERSON in report_df.columns else F.max("efectores")
    )
    return report_df.agg(
        lit(name).alias("report"),
        count("*").alias("n_rows"),
        people_count.alias("n_people"),
    )


def _build_index_and_tsv_changes(written: dict[str, DataFrame]) -> dict[str, Change]:
    index_df = union_by_name(
        *(_build_index_entry(name, df) for name, df in written.items())
    )
    tsv_change = replace(
        coverage.sort_for_display(written["coverage_by_area"]), as_tsv=True
    )
    return {"index": replace(index_df), COVERAGE_TSV: tsv_change}


def publish_reports(
    folder: str, output: Store, limits: Limits = CURRENT_LIMITS
) -> None:
    """Publish five reports, a coverage TSV and an ``index`` of the reports in a single commit."""
    delivery = StoredDelivery(output.spark, folder)
    with create_scratch_folder(output.spark) as scratch_dir:
        presence_df = materialize(coverage.build_presence_flags(delivery), scratch_dir)
        reports = {
            "eligibility_screen": screening.screen(delivery, limits),
            "multi_vehicle_owners": holdings.vehicles_over_limit(
                delivery, limits.vehicles
            ),
            "multi_property_owners": holdings.properties_over_limit(
                delivery, limits.properties
            ),
            "coverage_by_area": coverage.compute_coverage_by_area(
                delivery, listed=presence_df
            ),
            "active_coverage": coverage.compute_active_list_coverage(
                delivery, delivery.active_list, presence_df
            ),
        }
        changes = {name: replace(df) for name, df in reports.items()}
        output.commit(changes, derive=_build_index_and_tsv_changes)


def export_coverage(folder: str, output: Store) -> None:
    """Publish the coverage report as TSV, overwriting any previous export."""
    report_df = coverage.compute_coverage_by_area(StoredDelivery(output.spark, folder))
    output.commit(
        {COVERAGE_TSV: replace(coverage.sort_for_display(report_df), as_tsv=True)}
    )


def report_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all reports of an unpacked delivery and return their index."""
    output = create_scratch_store(spark)
    publish_reports(folder, output)
    return output.read("index")


def coverage_tsv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the coverage report as TSV and return the records as written."""
    output = create_scratch_store(spark)
    export_coverage(folder, output)
    return read_written_records(spark, output.paths(COVERAGE_TSV)[0])


def screening_tsv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the screening report as TSV for spreadsheets and return the records as written."""
    output = create_scratch_store(spark)
    dataset_name = "screening_tsv"
    output.commit(
        {
            dataset_name: replace(
                screening.eligibility_screen(spark, folder), as_tsv=True
            )
        }
    )
    return read_written_records(spark, output.paths(dataset_name)[0])
