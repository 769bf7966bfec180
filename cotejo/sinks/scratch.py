"""Intermediate data, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cotejo.session import is_local
from cotejo.sinks.filesystem import Folder, TemporaryFolder


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir``, which only a local session may leave unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return TemporaryFolder(spark, checkpoint_dir or f"file:{tempfile.gettempdir()}")


def materialize(rows: DataFrame, scratch: Folder | None = None) -> DataFrame:
    """Materialize the rows as a scratch table to truncate lineage and provide size statistics.

    The table is read back with the folder's session, which detaches a micro-batch from its stream.
    """
    scratch = scratch or create_scratch_folder(rows.sparkSession)
    path = f"{scratch.uri}/{uuid4().hex}"
    rows.write.parquet(path)
    return scratch.spark.read.schema(rows.schema).parquet(path)
