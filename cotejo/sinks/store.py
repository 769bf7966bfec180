"""A versioned output folder with atomic commits across its named datasets.

    <folder>/version=00000002-<token>/<dataset>/part-...   plain Parquet or text files
    <folder>/_commits/00000002.json                        written last; commits that version

A rerun supersedes earlier results by publishing a newer version. Nothing is overwritten or deleted,
so an interrupted job leaves the previous state readable and its partial output is never read.
"""

import json
from bisect import bisect
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cotejo.operators.groups import keep_last, union_by_name
from cotejo.operators.joins import skew_join
from cotejo.session import run_concurrently
from cotejo.sinks.filesystem import Folder
from cotejo.sinks.scratch import create_scratch_folder
from cotejo.sinks.tsv import READ_OPTIONS, write_tsv


class Batch(NamedTuple):
    """Identifies an input batch so that a store can detect replays."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Change:
    """New rows for a dataset and their write mode. Build one with the functions below."""

    rows: DataFrame
    whole: bool = False
    key: Sequence[str] = ()
    listed_in: str | None = None
    as_tsv: bool = False
    as_lines: bool = False


def replace(df: DataFrame, *, as_tsv: bool = False, as_lines: bool = False) -> Change:
    """Return a change that replaces the entire dataset.

    With ``as_lines``, the single string column is written byte for byte, one line per row.
    """
    return Change(df, whole=True, as_tsv=as_tsv, as_lines=as_lines)


def append(df: DataFrame) -> Change:
    """Return a change that appends rows to the dataset."""
    return Change(df)


def upsert(df: DataFrame, key: Sequence[str]) -> Change:
    """Return a change that upserts rows by ``key``. ``df`` must have one row per key."""
    return Change(df, key=key)


def replace_listed(
    df: DataFrame, key: Sequence[str], index_name: str, *, as_tsv: bool = False
) -> Change:
    """Return a change that replaces the rows for keys this commit upserts into ``index_name``.

    An indexed key with no new rows is cleared, which a partition overwrite cannot express.
    """
    return Change(df, key=key, listed_in=index_name, as_tsv=as_tsv)


class _DatasetMetadata(NamedTuple):
    """A dataset's entry in a commit record. ``versions`` lists active versions, newest first."""

    schema: dict
    key: Sequence[str]
    listed_in: str | None
    as_tsv: bool
    versions: Sequence[str]
    as_lines: bool = False


class Store:
    """A snapshot of a folder's datasets, taken when opened and updated by this instance's commits.

    If another writer commits in the meantime, the next commit fails to prevent a lost update.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self._datasets: dict[str, _DatasetMetadata] = {}
        self._progress: dict[str, int] = {}
        # Commit numbers are contiguous, so binary search for the latest, which holds the full state.
        commit_numbers = range(1, 10**8)
        self._commits = bisect(
            commit_numbers,
            False,
            key=lambda n: not self.folder.has(_commit_record_path(n)),
        )
        if self._commits:
            state = json.loads(
                self.folder.read_text(_commit_record_path(self._commits))
            )
            self._datasets = {
                name: _DatasetMetadata(**entry)
                for name, entry in state["datasets"].items()
            }
            self._progress = state["progress"]

    @property
    def datasets(self) -> list[str]:
        return sorted(self._datasets)

    def has_applied(self, batch: Batch) -> bool:
        """Return whether this batch, or a later one from the same source, has been committed."""
        return self._progress.get(batch.source, -1) >= batch.number

    def commit(
        self,
        changes: Mapping[str, Change],
        batch: Batch | None = None,
        derive: Callable[[dict[str, DataFrame]], Mapping[str, Change]] | None = None,
    ) -> None:
        """Write the changes concurrently, then publish them atomically.

        ``derive`` receives the Parquet data just written and returns more changes for this commit.
        """
        commit_number = self._commits + 1
        version = f"{commit_number:08d}-{uuid4().hex[:8]}"
        write_change = partial(self._write, version)
        datasets = self._datasets | run_concurrently(self.spark, write_change, changes)
        if derive:
            written_dfs = {
                name: self.spark.read.schema(change.rows.schema).parquet(
                    self._path(version, name)
                )
                for name, change in changes.items()
                if not (change.as_tsv or change.as_lines)
            }
            datasets |= run_concurrently(self.spark, write_change, derive(written_dfs))
        progress = self._progress | ({batch.source: batch.number} if batch else {})
        entries = {name: metadata._asdict() for name, metadata in datasets.items()}
        state = {"datasets": entries, "progress": progress}
        self.folder.write_text(_commit_record_path(commit_number), json.dumps(state))
        self._commits, self._datasets, self._progress = (
            commit_number,
            datasets,
            progress,
        )

    def _write(self, version: str, name: str, change: Change) -> _DatasetMetadata:
        schema = change.rows.schema.jsonValue()
        metadata = _DatasetMetadata(
            schema,
            list(change.key),
            change.listed_in,
            change.as_tsv,
            [version],
            change.as_lines,
        )
        if not change.whole and (previous := self._datasets.get(name)):
            if previous._replace(schema=schema, versions=[version]) != metadata:
                raise ValueError(
                    f"{name} in {self.folder.uri} belongs to a different job"
                )
            metadata = metadata._replace(versions=[version, *previous.versions])
        if change.as_tsv:
            write_tsv(change.rows, self._path(version, name), change.key)
        elif change.as_lines:
            change.rows.write.text(self._path(version, name), lineSep="\r\n")
        else:
            change.rows.write.parquet(self._path(version, name))
        return metadata

    def _path(self, version: str, name: str) -> str:
        return f"{self.folder.uri}/version={version}/{name}"

    def paths(self, name: str) -> list[str]:
        """Return a dataset's active version paths, newest first. All others are safe to expire."""
        return [self._path(version, name) for version in self._datasets[name].versions]

    def _scan(self, name: str, versions: Sequence[str]) -> DataFrame:
        """Read the given versions of a dataset, adding a ``version`` column."""
        metadata = self._datasets[name]
        paths = [self._path(version, name) for version in versions]
        schema = StructType.fromJson(metadata.schema)
        if metadata.as_lines:
            lines = self.spark.read.text(paths).toDF(*schema.names)
            return lines.withColumn("version", lit(versions[0]))
        if not metadata.as_tsv:
            reader = self.spark.read.schema(schema.add("version", "string"))
            return reader.option("basePath", self.folder.uri).parquet(*paths)
        reader = self.spark.read.schema(schema).options(**READ_OPTIONS)
        return union_by_name(
            *(
                reader.csv(path).select(*schema.names, lit(version).alias("version"))
                for version, path in zip(versions, paths)
            )
        )

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read a dataset's current rows, optionally filtered to the given ``keys``."""
        if name not in self._datasets:
            raise KeyError(f"{self.folder.uri} holds no dataset {name}")
        _, key, index_name, _, versions, _ = self._datasets[name]
        df = self._scan(name, versions)
        if keys is not None:
            df = skew_join(
                df, keys.select(*key).distinct(), key, "left_semi", match_nulls=True
            )
        if len(versions) > 1 and index_name:
            index_entries = self._scan(index_name, versions)
            latest_versions = index_entries.groupBy(*key).agg(
                F.max("version").alias("version")
            )
            df = skew_join(df, latest_versions, [*key, "version"], "left_semi")
        elif len(versions) > 1 and key:
            df = keep_last(df, key, "version")
        return df.drop("version")

    def beside_stored(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with any stored rows that have a matching key."""
        return (
            union_by_name(df, self.read(name, keys=df))
            if name in self._datasets
            else df
        )

    def compact(self, max_versions: int = 1, leave: Collection[str] = ()) -> None:
        """Compact the datasets into one version if any has more than ``max_versions`` versions.

        ``leave`` excludes append-only datasets that are not worth rewriting.
        """
        candidates = {
            name: metadata
            for name, metadata in self._datasets.items()
            if name not in leave and not metadata.as_lines
        }
        if any(
            len(metadata.versions) > max_versions for metadata in candidates.values()
        ):
            self.commit(
                {
                    name: Change(
                        self.read(name),
                        True,
                        metadata.key,
                        metadata.listed_in,
                        metadata.as_tsv,
                    )
                    for name, metadata in candidates.items()
                }
            )


def _commit_record_path(commit_number: int) -> str:
    return f"_commits/{commit_number:08d}.json"


def create_scratch_store(spark: SparkSession) -> Store:
    """Create a store in shared scratch storage that is deleted when the application exits."""
    return Store(spark, create_scratch_folder(spark).uri)
