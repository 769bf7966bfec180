"""Test helpers for comparing results and inspecting query plans."""

import io
import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from cotejo.sinks.filesystem import Folder
from cotejo.sources.delivery import STORED_SCHEMAS
from tests.inputs import ARROW_TYPES


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[Row]
    plan: str


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    column_types = {
        name: ARROW_TYPES[kind] for name, kind in map(str.split, ddl.split(","))
    }
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def stopping_before_commit():
    """Simulate a job failure after all data files are written but before the commit record."""
    return patch.object(Folder, "write_text", side_effect=InterruptedError)


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return value


def _to_multiset(rows: DataFrame | Iterable) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"


def load_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in STORED_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def get_final_plan(executed_df: DataFrame) -> str:
    """Return the final physical plan of a DataFrame that has already been executed."""
    plan_text = executed_df._jdf.queryExecution().executedPlan().toString()
    return plan_text.split("== Initial Plan ==")[0]


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return get_final_plan(df)


def measure_shuffle_bytes(df: DataFrame) -> float:
    """Execute the DataFrame and return its total uncompressed shuffle size in bytes."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    bytes_per_unit = {"B": 1, "KiB": 2**10, "MiB": 2**20, "GiB": 2**30}
    sizes = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w+)", plan.getvalue()
    )
    return sum(float(size) * bytes_per_unit[unit] for size, unit in sizes)
