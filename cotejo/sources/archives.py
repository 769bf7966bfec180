"""Extraction of gzip tar archives on the executors.

Gzip is not splittable, so this is the only step where one task processes an entire archive. It does
minimal work in constant memory, splitting each requested file into small numbered blocks of lines.
All downstream work runs in parallel in the JVM, even for a single very large archive.
"""

import codecs
import gzip
import hashlib
import io
import tarfile
import zlib
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from itertools import islice
from posixpath import basename
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cotejo.catalog import PACKAGE, TABLES
from cotejo.functions.text import get_code_page_characters
from cotejo.sources.files import resolve_filesystem, resolve_original_name

# The ``tabla`` value that marks an archive's summary row.
SUMMARY = "ARCHIVE"

_MEMBER_TYPE = pa.struct(
    {"member_path": pa.string(), "n_bytes": pa.int64(), "n_candidates": pa.int64()}
)
_SCHEMA = pa.schema(
    {
        PACKAGE: pa.int64(),
        "tabla": pa.string(),
        "nombre": pa.string(),
        "digest": pa.string(),
        "problem": pa.string(),
        "members": pa.map_(pa.string(), _MEMBER_TYPE),
        "has_strays": pa.bool_(),
        "member_path": pa.string(),
        "header": pa.string(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
    }
)

_BLOCK_BYTES = 32 * 2**10
_BATCH_ROWS = 256
_HELD_BLOCKS = 1024
_READ_BYTES = 2**20

# Errors caused by corrupt data. Storage errors are excluded so that the task fails and is retried.
_CORRUPT_ARCHIVE_ERRORS = (
    tarfile.TarError,
    gzip.BadGzipFile,
    zlib.error,
    EOFError,
    ValueError,
    OverflowError,
)


def _open_archive(archive: dict) -> BinaryIO:
    if archive["contenido"] is not None:
        return io.BytesIO(archive["contenido"])
    filesystem, path = resolve_filesystem(archive["path"])
    return io.BufferedReader(filesystem.open_input_file(path), _READ_BYTES)


def _iter_regular_files(stream: BinaryIO) -> Iterator[tuple[tarfile.TarInfo, BinaryIO]]:
    """Yield the regular files in archive order, decompressing in a single pass.

    Reads to EOF and raises if the tar is truncated or the gzip checksum does not match.
    """
    tar = tarfile.TarFile(
        fileobj=gzip.GzipFile(fileobj=stream, mode="rb"), errors="replace"
    )
    for member in tar:
        if member.isreg():
            yield member, tar.extractfile(member)
    # tarfile stops silently at a missing or corrupt header, so check for the trailing zero blocks.
    is_truncated = tar.fileobj.tell() < tar.offset + tarfile.BLOCKSIZE
    if is_truncated or any(tar.fileobj.read(tarfile.BLOCKSIZE)):
        raise tarfile.ReadError("no end-of-archive marker after the last readable file")
    tar.fileobj.seek(0, io.SEEK_END)


def _iter_line_blocks(
    file: BinaryIO, decoding_table: str, header_only: bool
) -> Iterator[dict]:
    """Yield the lines after the header in blocks. A header-only file yields one empty block."""

    def decode_lines(raw: bytes) -> str:
        lines = raw.replace(b"\r\n", b"\n").removesuffix(b"\r").removesuffix(b"\n")
        return codecs.charmap_decode(lines, "strict", decoding_table)[0]

    first_line = file.readline()
    header = decode_lines(first_line)
    line_no = 2
    has_more = bool(first_line)
    while has_more:
        raw = b"" if header_only else file.read(_BLOCK_BYTES) + file.readline()
        yield {"header": header, "first_line_no": line_no, "text": decode_lines(raw)}
        line_no += raw.count(b"\n")
        has_more = bool(raw and file.peek(1))


def _unpack_archive(
    archive: dict, tables: Collection[str], decoding_table: str, headers_only: bool
) -> Iterator[dict]:
    """Yield line blocks, then the summary. Blocks are buffered in case later data is corrupt."""
    name = resolve_original_name(archive["nombre"], archive.get("path"))
    summary = {PACKAGE: archive[PACKAGE], "tabla": SUMMARY, "nombre": name}
    member_by_table = {}
    n_candidates = Counter()
    buffer = []
    has_flushed = False
    with _open_archive(archive) as stream:
        summary["digest"] = hashlib.file_digest(stream, "sha256").hexdigest()
        stream.seek(0)
        try:
            for member, file in _iter_regular_files(stream):
                matches = [table for table in TABLES if table in basename(member.name)]
                n_candidates.update(matches)
                first_matches = [
                    table
                    for table in matches
                    if member_by_table.setdefault(table, member) is member
                ]
                target_tables = [table for table in first_matches if table in tables]
                origin = {PACKAGE: archive[PACKAGE], "member_path": member.name}
                for block in (
                    _iter_line_blocks(file, decoding_table, headers_only)
                    if target_tables
                    else ()
                ):
                    buffer += (
                        origin | block | {"tabla": table} for table in target_tables
                    )
                    if len(buffer) >= _HELD_BLOCKS:
                        yield from buffer
                        buffer, has_flushed = [], True
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield summary | {
                "problem": f"{type(error).__name__}: {error}",
                "has_strays": has_flushed,
            }
            return
    yield from buffer
    members = [
        (table, (info.name, info.size, n_candidates[table]))
        for table, info in member_by_table.items()
    ]
    yield summary | {"members": members}


def _iter_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch, _SCHEMA)


def unpack(
    archives: DataFrame,
    tables: Collection[str],
    code_page: str,
    *,
    headers_only: bool = False,
) -> DataFrame:
    """Return a summary row per archive and blocks of decoded lines for the requested ``tables``.

    ``archives`` has ``paquete_id``, ``nombre`` and ``contenido``; if ``contenido`` is null, the
    archive is read from ``path``. The summary lists the file matched to each catalog table, or sets
    ``problem`` if the archive is not a complete gzip tar file. If blocks of a large archive were
    emitted before the error, the summary also sets ``has_strays`` and the caller must discard them.
    """
    requested_tables = frozenset(tables)
    decoding_table = get_code_page_characters(code_page)

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_record_batches(
            row
            for batch in batches
            for archive in batch.to_pylist()
            for row in _unpack_archive(
                archive, requested_tables, decoding_table, headers_only
            )
        )

    input_columns = [
        name
        for name in (PACKAGE, "nombre", "contenido", "path")
        if name in archives.columns
    ]
    return archives.select(input_columns).mapInArrow(
        unpack_partition, from_arrow_schema(_SCHEMA)
    )
