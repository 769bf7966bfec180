"""Streaming job that screens archives as they arrive in a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cotejo.catalog import CODE_PAGE, PACKAGE
from cotejo.functions.labels import any_flag_set, concat_true_flag_names
from cotejo.operators.batches import ARRIVAL, in_batches
from cotejo.operators.groups import union_by_name
from cotejo.operators.joins import not_listed_in
from cotejo.plans.screening import evaluate_rules
from cotejo.rules import CURRENT_LIMITS, RULES, SCREENED_TABLES, Limits
from cotejo.sinks.filesystem import Folder
from cotejo.sinks.scratch import create_scratch_folder
from cotejo.sinks.store import Change, Store, append, create_scratch_store
from cotejo.sources.delivery import read_table
from cotejo.sources.files import list_empty_files, from_binary_files, land_files
from cotejo.sources.packages import open_packages
from cotejo.streaming.runner import AVAILABLE_NOW, StreamConfig, start_stream_to_store

FLAGGED = "flagged"
UNREADABLE = "unreadable"

_SCHEMAS = {
    FLAGGED: "paquete_id bigint, id_persona bigint, reasons string",
    UNREADABLE: "paquete_id bigint, nombre string, digest string, problem string",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_archives(
    landing: str,
    store: Store,
    limits: Limits = CURRENT_LIMITS,
    pace: StreamConfig = AVAILABLE_NOW,
    code_page: str = CODE_PAGE,
) -> StreamingQuery:
    """Screen each archive once, appending its ``flagged`` people or recording it as ``unreadable``.

    As with any file source, producers must finish writing an archive before moving it in.
    """
    spark = store.spark
    file_stream = (
        pace.reader(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(landing)
    )

    def build_changes(batch_df: DataFrame, scratch: Folder) -> dict[str, Change]:
        empty_files = list_empty_files(spark, landing, PACKAGE)
        if UNREADABLE in store.datasets:
            empty_files = not_listed_in(empty_files, store.read(UNREADABLE), [PACKAGE])
        packages = open_packages(
            union_by_name(batch_df, empty_files), SCREENED_TABLES, code_page
        ).staged(scratch)
        flagged = (
            evaluate_rules(packages, limits)
            .where(any_flag_set(RULES))
            .select(*packages.person, concat_true_flag_names(RULES).alias("reasons"))
        )
        return {FLAGGED: append(flagged), UNREADABLE: append(packages.unreadable())}

    if not store.datasets:
        store.commit(
            {
                name: append(spark.createDataFrame([], schema))
                for name, schema in _SCHEMAS.items()
            }
        )
    archives = from_binary_files(file_stream, PACKAGE)
    return start_stream_to_store(store, archives, build_changes, pace, logs=[FLAGGED])


def stream_package_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored archives in arrival order and return the people flagged in each."""
    store = create_scratch_store(spark)
    with create_scratch_folder(spark) as landing:
        for batch_df in in_batches(read_table(spark, folder, "paquetes"), ARRIVAL):
            land_files(batch_df, PACKAGE, landing.uri)
            watch_archives(landing.uri, store).awaitTermination()
    return store.read(FLAGGED)
