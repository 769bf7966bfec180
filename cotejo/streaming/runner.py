"""Shared streaming utilities: landing folders, exactly-once commits and backlog replay."""

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import zip_longest
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cotejo.operators.batches import in_batches
from cotejo.sinks.filesystem import Folder
from cotejo.sinks.scratch import create_scratch_folder
from cotejo.sinks.store import Batch, Change, Store, create_scratch_store
from cotejo.sources.delivery import STORED_SCHEMAS, read_table

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_MAX_VERSIONS = 24
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and sizing options. Without an ``interval``, the stream stops once it has caught up.

    ``state_partitions`` defaults to the session's shuffle partitions and is fixed by the first run.
    """

    interval: str | None = None
    max_batch_bytes: int = 64 * 2**30
    state_partitions: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.option("maxBytesPerTrigger", self.max_batch_bytes)

    @property
    def trigger(self) -> dict:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = StreamConfig()


def read_landing_stream(
    spark: SparkSession, landing: str, table: str, pace: StreamConfig
) -> DataFrame:
    """Stream Parquet files from ``<landing>/<table>`` using the table's declared schema."""
    source_folder = Folder(spark, f"{landing}/{table}")
    source_folder.create()
    return pace.reader(spark).schema(STORED_SCHEMAS[table]).parquet(source_folder.uri)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all copies of a row to one task, whereas an aggregate reduces them
    before the shuffle. A row is new if its minimum and maximum batch timestamps are equal.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _state_settings(spark: SparkSession, pace: StreamConfig) -> Iterator[None]:
    """Temporarily set the session config that a streaming query captures at startup.

    State is never evicted, so it is kept off-heap in RocksDB unless the session sets a provider.
    """
    with _START_LOCK:
        original_conf = {
            key: spark.conf.get(key, None)
            for key in (_STATE_PROVIDER_KEY, _SHUFFLE_PARTITIONS_KEY)
        }
        spark.conf.set(
            _STATE_PROVIDER_KEY, original_conf[_STATE_PROVIDER_KEY] or _ROCKSDB_PROVIDER
        )
        if pace.state_partitions:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, pace.state_partitions)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def start_stream_to_store(
    store: Store,
    stream_df: DataFrame,
    build_changes: Callable[[DataFrame, Folder], Mapping[str, Change]],
    pace: StreamConfig,
    logs: Collection[str] = (),
) -> StreamingQuery:
    """Commit ``build_changes(batch_df, scratch)`` to the store exactly once per micro-batch.

    The checkpoint is kept in the store's folder, and each commit is tagged with its batch ID. An
    already committed batch that Spark replays after a restart is still computed to advance the
    state, but is not committed again. ``scratch`` is deleted after each batch. The store is
    compacted periodically, skipping the append-only ``logs``, which compaction would only copy.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch("stream", batch_id)
        if store.has_applied(batch):
            batch_df.write.format("noop").mode("append").save()
            return
        with create_scratch_folder(store.spark) as scratch:
            store.commit(build_changes(batch_df, scratch), batch)
        store.compact(_MAX_VERSIONS, leave=logs)

    with _state_settings(store.spark, pace):
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{store.folder.uri}/_checkpoint")
            .trigger(**pace.trigger)
            .foreachBatch(process_batch)
            .start()
        )


def replay(
    spark: SparkSession,
    folder: str,
    order_by_table: Mapping[str, str],
    start_query: Callable[..., StreamingQuery],
) -> Store:
    """Replay entire stored tables through a streaming job and return its output store.

    ``order_by_table`` gives each table's arrival order. The tables are written in a few batches.
    After each round of writes, the job resumes from its checkpoint and runs until it has caught up.
    """
    output_store = create_scratch_store(spark)
    tables = [read_table(spark, folder, name) for name in order_by_table]
    table_batches = list(map(in_batches, tables, order_by_table.values()))
    # The full input is known, so size the state to match: one partition per input split or core.
    num_splits = sum(table.rdd.getNumPartitions() for table in tables)
    stream_config = StreamConfig(
        state_partitions=max(num_splits, spark.sparkContext.defaultParallelism)
    )
    with create_scratch_folder(spark) as landing:
        for batch_group in zip_longest(*table_batches):
            for name, batch_df in zip(order_by_table, batch_group):
                if batch_df is not None:
                    batch_df.write.mode("append").parquet(f"{landing.uri}/{name}")
            start_query(
                landing.uri, output_store, pace=stream_config
            ).awaitTermination()
    return output_store
