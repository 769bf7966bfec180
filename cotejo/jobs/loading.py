"""Jobs that incrementally update stored tables from batches of archives or records.

Each batch is a single commit, so an interrupted job can safely be rerun. Archives are passed as
rows of ``paquete_id``, ``nombre`` and ``contenido``, plus ``oficina`` and ``corte`` for jobs that
compare deliveries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from cotejo.catalog import CODE_PAGE, DATA_TABLES, PACKAGE, PERSON, names
from cotejo.functions.values import as_period
from cotejo.jobs.deliveries import get_typed_tables
from cotejo.operators.batches import ARRIVAL, in_batches, in_groups
from cotejo.operators.groups import keep_last, union_by_name
from cotejo.operators.joins import listed_in, not_listed_in, skew_join, drop_null_keys
from cotejo.plans.intake import compute_table_sizes
from cotejo.sinks.scratch import materialize, create_scratch_folder
from cotejo.sinks.store import (
    Store,
    append,
    replace_listed,
    create_scratch_store,
    upsert,
)
from cotejo.sources.delivery import Delivery, read_table
from cotejo.sources.loaded import LoadedDeliveries
from cotejo.sources.packages import Packages, open_packages

LEDGER = "ledger"
OFFICES = "offices"
IDENTITIES = "identities"
JOB_MONTHS = "job_months"
APPLIED_RECORDS = "applied_records"
QUARANTINE = "quarantine"

JOB_MONTH_KEY = (PERSON, "cuit_empleador", "periodo_base")

# Enough archives per commit to saturate a large cluster.
ARCHIVE_BATCH_SIZE = 20_000

_RECENCY_SQL = f"struct(corte, {PACKAGE})"
_MAX_VERSIONS = 24


def _commit_tables(
    store: Store, packages: Packages, index: str, listed: DataFrame, key: str
) -> None:
    tables = get_typed_tables(packages)
    changes = {name: replace_listed(df, [key], index) for name, df in tables.items()}
    store.commit(changes | {index: upsert(listed, [key])})


def _get_ledger_changes(store: Store, incoming: DataFrame) -> DataFrame:
    """Return ledger entries for new archives and existing ones with a new, lower-id duplicate."""
    entries = incoming.withColumn("known_original", lit(None).cast("bigint"))
    if LEDGER in store.datasets:
        duplicates = listed_in(
            store.read(LEDGER).where("problem IS NULL"), incoming, ["digest"]
        )
        original_sql = f"coalesce(duplicate_of, {PACKAGE}) AS known_original"
        entries = union_by_name(
            entries, duplicates.selectExpr(*incoming.columns, original_sql)
        )
    originals = entries.groupBy("digest").agg(F.min(PACKAGE).alias("original"))
    return (
        skew_join(entries, originals, ["digest"])
        .where("original IS DISTINCT FROM known_original")
        .selectExpr(
            *incoming.columns,
            f"""CASE WHEN problem IS NOT NULL THEN 'unreadable'
                     WHEN original < {PACKAGE} THEN 'duplicate' ELSE 'loaded' END AS status""",
            "if(status = 'duplicate', original, NULL) AS duplicate_of",
        )
    )


def _load_archive_batch(archives: DataFrame, store: Store, code_page: str) -> None:
    with open_packages(archives, code_page=code_page).while_staged() as packages:
        entries = materialize(_get_ledger_changes(store, packages.archives()))
        loaded = packages.only(entries.where("status = 'loaded'").select(PACKAGE))
        _commit_tables(store, loaded, LEDGER, entries, PACKAGE)


def load_archives(
    archives: DataFrame,
    store: Store,
    code_page: str = CODE_PAGE,
    group_size: int = ARCHIVE_BATCH_SIZE,
) -> None:
    """Load the data tables of archives that are not yet in the store's ``ledger``.

    Archives are committed in batches of ``group_size``, so an interruption loses only the current
    batch. Byte-identical archives are deduplicated to the smallest id, regardless of arrival order.
    """
    pending = archives.select(PACKAGE)
    if LEDGER in store.datasets:
        pending = not_listed_in(pending, store.read(LEDGER), [PACKAGE])
    for batch in in_groups(archives, pending, group_size):
        _load_archive_batch(batch, store, code_page)
    if LEDGER not in store.datasets:
        _load_archive_batch(archives.limit(0), store, code_page)


def read_loaded_deliveries(store: Store) -> Delivery:
    """Read the deliveries written by ``load_archives``."""
    return LoadedDeliveries(
        store, store.read(LEDGER).where("status = 'loaded'").select(PACKAGE)
    )


def ledger(store: Store) -> DataFrame:
    """Return each processed archive's status and total row count across the data tables."""
    entries = store.read(LEDGER).select(PACKAGE, "status", "duplicate_of")
    rows = read_loaded_deliveries(store).listings(DATA_TABLES)
    row_counts = rows.groupBy(PACKAGE).agg(count("*").alias("n_rows"))
    return entries.join(row_counts, PACKAGE, "left").fillna({"n_rows": 0})


def _filter_newer_than_stored(archives: DataFrame, store: Store) -> DataFrame:
    incoming = archives.select("oficina", "corte", PACKAGE)
    if OFFICES not in store.datasets:
        return incoming
    stored = store.read(OFFICES).selectExpr("oficina", f"{_RECENCY_SQL} AS stored")
    joined = skew_join(incoming, stored, ["oficina"], "left")
    return joined.where(f"stored IS NULL OR {_RECENCY_SQL} > stored").drop("stored")


def _refresh_office_batch(archives: DataFrame, store: Store, code_page: str) -> None:
    with open_packages(archives, code_page=code_page).while_staged() as packages:
        readable = listed_in(
            _filter_newer_than_stored(archives, store), packages.scopes(), [PACKAGE]
        )
        latest = materialize(keep_last(readable, ["oficina"], _RECENCY_SQL))
        latest_packages = packages.only(latest.select("oficina", PACKAGE))
        _commit_tables(store, latest_packages, OFFICES, latest, "oficina")


def refresh_offices(
    archives: DataFrame,
    store: Store,
    code_page: str = CODE_PAGE,
    group_size: int = ARCHIVE_BATCH_SIZE,
) -> None:
    """Replace the rows of each office for which the batch has a newer readable delivery.

    Deliveries are ordered by cut-off, then by id. Archives that are no newer than the stored
    delivery are skipped without being decompressed. ``offices`` lists the current deliveries.
    """
    pending = _filter_newer_than_stored(archives, store).select(PACKAGE)
    for batch in in_groups(archives, pending, group_size):
        _refresh_office_batch(batch, store, code_page)
    if OFFICES not in store.datasets:
        _refresh_office_batch(archives.limit(0), store, code_page)


def read_latest_office_deliveries(store: Store) -> Delivery:
    """Read the latest delivery for each office, as written by ``refresh_offices``."""
    return LoadedDeliveries(store, store.read(OFFICES).select("oficina", PACKAGE))


def merge_identities(
    archives: DataFrame, store: Store, code_page: str = CODE_PAGE
) -> None:
    """Upsert one record per person, by latest cut-off, then highest archive id, then first line."""
    with open_packages(archives, ["DATOS"], code_page).while_staged() as packages:
        records = drop_null_keys(
            packages.only(archives.select(PACKAGE, "corte")).identities, PERSON
        )
        records = records.select(
            *names(DATA_TABLES["DATOS"]), PACKAGE, "corte", "line_no"
        )
        candidates = store.beside_stored(IDENTITIES, records)
        latest = keep_last(candidates, [PERSON], f"struct(corte, {PACKAGE}, -line_no)")
        store.commit({IDENTITIES: upsert(latest, [PERSON])})


def _filter_unapplied_records(jobs: DataFrame, store: Store) -> DataFrame:
    """Return the distinct records not applied by an earlier batch, with a content ``digest``."""
    records = jobs.withColumn(
        "digest", xxhash64(to_json(struct(*sorted(jobs.columns))))
    )
    if APPLIED_RECORDS in store.datasets:
        min_line_no, max_line_no = jobs.agg(F.min("line_no"), F.max("line_no")).first()
        in_range = col("line_no").between(min_line_no, max_line_no) | isnull("line_no")
        applied = store.read(APPLIED_RECORDS).where(in_range)
        records = skew_join(
            records, applied, applied.columns, "left_anti", match_nulls=True
        )
    return records.distinct()


def merge_job_records(jobs: DataFrame, store: Store) -> None:
    """Upsert the latest record for each job and month, and count its versions.

    Records are identified by ``line_no`` and content, so batches may overlap, be replayed or be
    split differently. An existing line with different content counts as a new record. Only job
    months affected by new records are written. Records with no valid person, employer or period go
    to ``quarantine``.
    """
    is_valid = isnotnull(PERSON) & isnotnull("cuit_empleador") & isnotnull("period")
    with create_scratch_folder(store.spark) as scratch:
        updates = materialize(
            _filter_unapplied_records(jobs, store).withColumn("period", as_period()),
            scratch,
        )
        n_updates, periods = updates.agg(count("*"), collect_set("period")).first()
        if not n_updates and APPLIED_RECORDS in store.datasets:
            return
        key = [*JOB_MONTH_KEY, "period"]
        job_months = (
            store.beside_stored(
                JOB_MONTHS, updates.where(is_valid).withColumn("n_versions", lit(1))
            )
            .where(col("period").isin(periods))
            .groupBy(*key)
            .agg(
                expr("max(struct(line_no, digest, base, monto)) AS latest"),
                F.sum("n_versions").alias("n_versions"),
            )
            .select(*JOB_MONTH_KEY, "latest.*", "n_versions", "period")
            .sortWithinPartitions("period")
        )
        store.commit(
            {
                APPLIED_RECORDS: append(updates.select("line_no", "digest")),
                JOB_MONTHS: upsert(job_months, key),
                QUARANTINE: append(updates.where(~is_valid).select(*jobs.columns)),
            }
        )
    store.compact(_MAX_VERSIONS, leave=[APPLIED_RECORDS, QUARANTINE])


def read_merged_job_months(store: Store) -> DataFrame:
    """Read the job months written by ``merge_job_records``."""
    return store.read(JOB_MONTHS).drop("digest", "period")


def package_resumable_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored archives in two runs and return the ledger.

    The first run loads only the earlier arrivals. The second reopens the store, receives all
    archives and uses the ledger to skip those already processed.
    """
    archives = read_table(spark, folder, "paquetes")
    output_uri = create_scratch_folder(spark).uri
    for batch in (in_batches(archives, ARRIVAL, 2)[0], archives):
        load_archives(batch, Store(spark, output_uri))
    return ledger(Store(spark, output_uri))


def office_snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stored archives in arrival order and return the table sizes for each office."""
    store = create_scratch_store(spark)
    for batch in in_batches(read_table(spark, folder, "paquetes"), ARRIVAL):
        refresh_offices(batch, store)
    sizes = compute_table_sizes(read_latest_office_deliveries(store))
    return sizes.select("oficina", "tabla", PACKAGE, "n_rows", "n_people")


def package_identity_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stored archives in arrival order and return each person's current identity."""
    store = create_scratch_store(spark)
    for batch in in_batches(read_table(spark, folder, "paquetes"), ARRIVAL):
        merge_identities(batch, store)
    return store.read(IDENTITIES).drop("line_no")


def job_corrections_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the job records in file order and return the corrected record of each job month."""
    store = create_scratch_store(spark)
    for batch in in_batches(read_table(spark, folder, "empleo_dependiente"), "line_no"):
        merge_job_records(batch, store)
    return read_merged_job_months(store)
