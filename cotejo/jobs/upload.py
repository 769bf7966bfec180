"""Upload deliveries to a relational database."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from cotejo.catalog import CODE_LISTS, CODE_PAGE, DATA_TABLES, PACKAGE, TABLES
from cotejo.jobs.deliveries import ARCHIVES, get_typed_tables
from cotejo.operators.batches import in_groups
from cotejo.session import is_local
from cotejo.sinks.database import Database
from cotejo.sinks.scratch import materialize, create_scratch_folder
from cotejo.sources.files import read_files
from cotejo.sources.packages import land_stored_archives, open_packages

JDBC_URL_CONFIG_KEY = "spark.cotejo.jdbc.url"

_CODE_LISTS_TABLE = "tca"


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.cotejo.jdbc.url``.

    If it is unset, a local session falls back to a temporary embedded Derby database. Other
    processes cannot connect to that database, so the setting is required on a cluster.
    """
    if url := spark.conf.get(JDBC_URL_CONFIG_KEY, None):
        return Database(spark, url)
    scratch_uri = create_scratch_folder(spark).uri
    if not (is_local(spark) and scratch_uri.startswith("file:")):
        raise ValueError(
            f"set {JDBC_URL_CONFIG_KEY} to a database that all executors can reach"
        )
    derby_home = scratch_uri.removeprefix("file:")
    java_system = spark.sparkContext._jvm.java.lang.System
    java_system.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{derby_home}/derby.log"
    )
    return Database(spark, f"jdbc:derby:{derby_home}/database;create=true")


def upload(
    archive_folder: str,
    database: Database,
    code_page: str = CODE_PAGE,
    group_size: int = 500,
) -> None:
    """Upload the 14 data tables, the code lists as ``tca`` and the list of ``archives``.

    Each transaction writes ``group_size`` deliveries and replaces any previous upload of them, so
    readers never see a partial delivery, even if the job is interrupted.
    """
    archives = read_files(database.spark, archive_folder, PACKAGE)
    batches = in_groups(archives, archives.select(PACKAGE), group_size)
    # If there are no archives, process one empty batch so that the tables are still created.
    for batch in chain([next(batches, archives)], batches):
        with open_packages(batch, TABLES, code_page).while_parsed() as packages:
            extras = {
                _CODE_LISTS_TABLE: packages.alike(CODE_LISTS),
                ARCHIVES: packages.archives(),
            }
            database.replace_listed(
                get_typed_tables(packages) | extras, PACKAGE, ARCHIVES
            )


def count_uploaded_rows(database: Database) -> DataFrame:
    """Query the database for row counts per delivery and table."""
    key = database.quoted(PACKAGE)
    count_sql = " UNION ALL ".join(
        f"SELECT {key}, '{table}' AS table_name, count(*) AS n_rows FROM {table} GROUP BY {key}"
        for table in [*map(str.lower, DATA_TABLES), _CODE_LISTS_TABLE]
    )
    return database.query(count_sql).selectExpr(
        PACKAGE, "trim(table_name) AS table_name", "bigint(n_rows) AS n_rows"
    )


def database_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Upload the stored archives and return the database row counts per archive and table."""
    database = get_configured_database(spark)
    upload(land_stored_archives(spark, folder), database)
    return materialize(count_uploaded_rows(database))
