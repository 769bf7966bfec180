"""Whole-file I/O: read files from a folder and write stored files to a landing folder.

A file named ``id<number>--<name>`` uses that number as its id. Any other file uses a hash of its
name, so ids are stable across runs. Unsafe file names are replaced on landing with a sanitized
placeholder that starts with a tilde, and the original name is saved in a hidden sidecar file.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace

from cotejo.operators.groups import union_by_name
from cotejo.sinks.filesystem import Folder

# Larger files are not loaded into a row; tasks stream them from their paths instead.
MAX_INLINE_BYTES = 32 * 2**20

_ID_PREFIX = "^id(-?[0-9]+)--"
_PLACEHOLDER = "~"
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop URI to an Arrow file system and path."""
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def file_id(name_expr: str) -> Column:
    """Derive a file id from a column or SQL expression that holds the file's base name."""
    id_expr = (
        f"try_cast(nullif(regexp_extract({name_expr}, '{_ID_PREFIX}'), '') AS bigint)"
    )
    return expr(f"coalesce({id_expr}, xxhash64({name_expr}) & {2**63 - 1})")


def _name_sidecar_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/.{name}.name"


def resolve_original_name(name: str, uri: str | None) -> str:
    """Return the original name of the file landed at ``uri``, using its sidecar if present."""
    if uri and name.startswith(_PLACEHOLDER):
        filesystem, path = resolve_filesystem(_name_sidecar_path(uri))
        if filesystem.get_file_info(path).is_file:
            with filesystem.open_input_file(path) as file:
                return file.read().decode()
    return name


def _with_file_id(files: DataFrame, id_column: str) -> DataFrame:
    return files.select(
        file_id("name").alias(id_column),
        regexp_replace("name", _ID_PREFIX, "").alias("nombre"),
        "path",
        "contenido",
    )


def from_binary_files(
    files: DataFrame, id_column: str, max_inline_bytes: int = MAX_INLINE_BYTES
) -> DataFrame:
    """Return ``(id, nombre, path, contenido)`` from a batch or streaming ``binaryFile`` source.

    The id is derived from file metadata, so filtering on it opens only the matching files.
    """
    metadata_exprs = (
        "path",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS name",
    )
    small_files = files.where(f"length <= {max_inline_bytes}").selectExpr(
        *metadata_exprs, "content AS contenido"
    )
    large_files = files.where(f"length > {max_inline_bytes}").selectExpr(
        *metadata_exprs
    )
    return _with_file_id(union_by_name(small_files, large_files), id_column)


def list_empty_files(spark: SparkSession, folder: str, id_column: str) -> DataFrame:
    """List the zero-byte files in a folder, which Spark's file sources silently skip."""
    uri = Folder(spark, folder).uri
    filesystem, path = resolve_filesystem(uri)
    root_info = filesystem.get_file_info(path)
    paths = [
        uri + entry.path.removeprefix(root_info.path)
        for entry in (
            [root_info]
            if root_info.is_file
            else filesystem.get_file_info(FileSelector(path))
        )
        if entry.is_file
        and entry.size == 0
        and not entry.base_name.startswith((".", "_"))
    ]
    paths_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    empty_files = paths_df.selectExpr(
        "path", "substring_index(path, '/', -1) AS name", "X'' AS contenido"
    )
    return _with_file_id(empty_files, id_column)


def read_files(
    spark: SparkSession,
    folder: str,
    id_column: str,
    max_inline_bytes: int = MAX_INLINE_BYTES,
) -> DataFrame:
    """Read a folder's files as ``(id, nombre, path, contenido)``; large files have null content."""
    files = spark.read.format("binaryFile").load(folder)
    return union_by_name(
        from_binary_files(files, id_column, max_inline_bytes),
        list_empty_files(spark, folder, id_column),
    )


def repartition_if_needed(files: DataFrame, id_column: str) -> DataFrame:
    """Repartition stored files by id if there are too few partitions to use all cores."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(cores, id_column)
        if files.rdd.getNumPartitions() < cores
        else files
    )


def _write_atomically(filesystem: FileSystem, path: str, content: pa.Buffer) -> None:
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as output:
        output.write(content)
    filesystem.move(temp_path, path)


def land_files(files: DataFrame, id_column: str, folder: str, suffix: str = "") -> str:
    """Write ``(id, nombre, contenido)`` rows as files from the executors; return the folder URI.

    Each file is renamed into place only once complete, so a retried task or a stream watching the
    folder never sees a partial file.
    """
    target = Folder(files.sparkSession, folder)
    target.create()
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_filesystem(uri)
        for batch in batches:
            for id_value, name, content in zip(*batch.columns):
                safe_name = re.sub(r"[^A-Za-z0-9._-]", "_", name.as_py())[:150]
                placeholder_prefix = "" if safe_name == name.as_py() else _PLACEHOLDER
                file_path = f"{path}/id{id_value}--{placeholder_prefix}{safe_name.removesuffix(suffix)}{suffix}"
                if placeholder_prefix:
                    _write_atomically(
                        filesystem, _name_sidecar_path(file_path), name.as_buffer()
                    )
                _write_atomically(filesystem, file_path, content.as_buffer())
            yield batch.select([id_column])

    written_ids = files.select(id_column, "nombre", "contenido").mapInArrow(
        write_partition, f"{id_column} long"
    )
    written_ids.write.format("noop").mode("append").save()
    return uri
