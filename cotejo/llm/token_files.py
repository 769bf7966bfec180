"""Read and write a tokenised corpus as flat binary files that a training job can memory-map.

The corpus is range-partitioned into shards by ``doc_id``. Each shard has three little-endian files:

- ``.bin``: unsigned token ids, 16-bit if the vocabulary fits and 32-bit otherwise;
- ``.idx``: unsigned 64-bit offsets into ``.bin``, one per document plus a final end offset;
- ``.ids``: the signed 64-bit ``doc_id`` of each document. Null ids sort last and are omitted.

The Parquet table ``manifest`` lists each shard with its ``base``, the total token count of all
preceding shards. Every task attempt writes to unique file names and only files in the manifest are
committed, so task retries cannot corrupt the output.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id, xxhash64

from cotejo.llm.arrays import to_binary_array, iter_bounded_slices
from cotejo.llm.corpus import select_id_and_text
from cotejo.llm.encoding import TOKEN_ID_DTYPE, Encoder, Vocabulary
from cotejo.sinks.filesystem import Folder
from cotejo.sources.files import resolve_filesystem

_OFFSET_DTYPE = np.dtype("<u8")
_DOC_ID_DTYPE = np.dtype("<i8")
_SHARD_SCHEMA = (
    "shard bigint, name string, id_type string, n_docs bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TOKENS_PER_BATCH = 1 << 20


def _write_shard(
    encoder: Callable[[], Encoder],
    id_type: np.dtype,
    uri: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, folder = resolve_filesystem(uri)
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid4().hex}"
    n_docs = n_tokens = 0
    with (
        fs.open_output_stream(f"{folder}/{name}.bin") as token_file,
        fs.open_output_stream(f"{folder}/{name}.idx") as offset_file,
        fs.open_output_stream(f"{folder}/{name}.ids") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET_DTYPE))
        for doc_ids, token_ids, offsets in encoder().encode(
            chain([first_batch], batches)
        ):
            token_file.write(token_ids)
            offset_file.write((n_tokens + offsets[1:]).astype(_OFFSET_DTYPE))
            doc_id_file.write(doc_ids.drop_null().to_numpy().astype(_DOC_ID_DTYPE))
            n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(token_ids)
    yield pa.RecordBatch.from_pylist(
        [
            dict(
                shard=shard_id,
                name=name,
                id_type=id_type.str,
                n_docs=n_docs,
                n_tokens=n_tokens,
            )
        ]
    )


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, path: str, shard_text_bytes: int = 32 << 20
) -> None:
    """Tokenise ``(doc_id, text)`` rows and write the token ids to the shared folder ``path``.

    Each shard covers about ``shard_text_bytes`` of text. Base offsets come from a prefix sum over
    one row per shard, not per document. Raises ``FileExistsError`` if a manifest already exists.

    A null or empty text is encoded as just the end-of-text token. Every row is written: rows with
    duplicate ids are adjacent, in an order that depends only on their texts, and null ids sort
    last. Other columns are ignored, and empty input produces an empty manifest.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.has("manifest"):
        raise FileExistsError(f"{folder.uri} already holds token files")
    folder.create()
    texts = select_id_and_text(docs)
    n_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 1
    sort_keys = [col("doc_id").asc_nulls_last(), col("digest")]
    id_type = vocabulary.narrowest_type()
    encoder = vocabulary.encoder_per_worker(docs.sparkSession, id_type)
    write_partition = partial(_write_shard, encoder, id_type, folder.uri)
    shards = (
        texts.withColumns({"digest": xxhash64("text"), "origin": spark_partition_id()})
        # Including the source partition id lets range partitioning split runs of identical rows.
        .repartitionByRange(ceil(n_bytes / shard_text_bytes), *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("base", base_offset).write.parquet(f"{folder.uri}/manifest")


def _load_array(fs: FileSystem, path: str, dtype: np.dtype) -> np.ndarray:
    """Load a file as an array, memory-mapping local files and reading remote ones into memory."""
    is_local = isinstance(fs, LocalFileSystem)
    with pa.memory_map(path) if is_local else fs.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _read_shards(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_filesystem(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        stem = f"{folder}/{shard['name']}"
        token_ids = _load_array(fs, f"{stem}.bin", np.dtype(shard["id_type"]))
        offsets = _load_array(fs, f"{stem}.idx", _OFFSET_DTYPE).astype(np.int64)
        if len(token_ids) != shard["n_tokens"] or len(offsets) != shard["n_docs"] + 1:
            raise OSError(f"{stem} is not as long as the manifest says")
        non_null_ids = pa.array(_load_array(fs, f"{stem}.ids", _DOC_ID_DTYPE))
        doc_ids = pa.concat_arrays(
            [non_null_ids, pa.nulls(shard["n_docs"] - len(non_null_ids), pa.int64())]
        )
        for chunk in iter_bounded_slices(np.diff(offsets), _TOKENS_PER_BATCH):
            bounds = offsets[chunk.start : chunk.stop + 1]
            chunk_token_ids = token_ids[bounds[0] : bounds[-1]].astype(TOKEN_ID_DTYPE)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[chunk],
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(chunk_token_ids, bounds - bounds[0]),
                }
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into one ``(doc_id, start, n_tokens, ids)`` row per document.

    ``start`` is the document's token offset in the corpus. ``ids`` holds little-endian unsigned
    32-bit integers, regardless of their width on disk.
    """
    uri = Folder(spark, path).uri
    manifest = spark.read.parquet(f"{uri}/manifest")
    partitioned_manifest = manifest.repartition(max(1, manifest.count()))
    return partitioned_manifest.mapInArrow(partial(_read_shards, uri), _DOCUMENT_SCHEMA)
