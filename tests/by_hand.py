"""Reference delivery readers built on the standard library, used to validate the Spark readers."""

import csv
import gzip
import io
import re
import tarfile
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date
from functools import cache

import duckdb

from cotejo.catalog import BENEFIT_TABLES, DATA_TABLES, TABLES, names
from cotejo.functions.values import MISSING_MARKERS
from cotejo.sources.delivery import STORED_SCHEMAS
from cotejo.statements import get_report_sql
from tests.checks import read_rows
from tests.inputs import make_arrow_table


def read_value(text: str | None, kind: str):
    if text is None or text in MISSING_MARKERS:
        return None
    trimmed = text.strip(" ")
    if kind == "long":
        is_valid_long = (
            re.fullmatch("[+-]?[0-9]+", trimmed) and -(2**63) <= int(trimmed) < 2**63
        )
        return int(trimmed) if is_valid_long else None
    if kind == "number":
        return (
            float(trimmed) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", trimmed) else None
        )
    if kind == "date":
        try:
            parsed_date = date.fromisoformat(trimmed)
        except ValueError:
            return None
        return parsed_date if parsed_date.isoformat() == trimmed else None
    return text


def fields_of(line: str) -> list[str]:
    return next(csv.reader([line], delimiter="\t")) or [""]


def read_numbered_lines(content: bytes, encoding: str) -> list[tuple[int, str]]:
    """Return the non-empty lines of a file with their 1-based line numbers."""
    lines = enumerate(re.split("\r?\n", content.decode(encoding)), start=1)
    return [(line_no, line) for line_no, line in lines if line]


def parse_header(content: bytes, encoding: str) -> list[str]:
    header_line = re.split("\r?\n", content.decode(encoding))[0]
    return (
        [name.strip(" ").lower() for name in fields_of(header_line)] if content else []
    )


@dataclass
class Archive:
    receipt: dict
    files: list[tuple[str, bytes]] | None
    by_header: bool = False

    @property
    def id(self) -> int:
        return self.receipt["paquete_id"]

    def candidates(self, table: str) -> list[tuple[str, bytes]]:
        return [file for file in self.files if table in file[0].split("/")[-1]]

    def content(self, table: str) -> bytes:
        return self.candidates(table)[0][1] if self.candidates(table) else b""

    def header(self, table: str) -> list[str]:
        return parse_header(self.content(table), "cp1252")

    def lines(self, table: str) -> list[tuple[int, str, list[str]]]:
        lines = read_numbered_lines(self.content(table), "cp1252")
        return [
            (line_no, line, fields_of(line)) for line_no, line in lines if line_no > 1
        ]

    def rows(self, table: str) -> list[dict]:
        layout = TABLES[table]
        header = self.header(table) if self.by_header else names(layout)
        raw_records = (
            (line_no, dict(zip(reversed(header), reversed(fields))))
            for line_no, _, fields in self.lines(table)
            if len(fields) == len(header)
        )
        return [
            {"line_no": line_no}
            | {name: read_value(record.get(name), kind) for name, kind in layout}
            for line_no, record in raw_records
        ]

    def people(self, table: str) -> set[int]:
        return {row["id_persona"] for row in self.rows(table)} - {None}

    def run(self, report: Callable, active_list: Iterable[dict] = ()) -> list[tuple]:
        """Run a report's reference SQL in DuckDB against only this archive's tables."""
        connection = duckdb.connect()
        for table in DATA_TABLES:
            if table.lower() in STORED_SCHEMAS:
                connection.register(
                    table.lower(), make_arrow_table(table.lower(), self.rows(table))
                )
        benefits = [
            row | {"tabla": table, "monto": str(row.get("monto"))}
            for table in BENEFIT_TABLES
            for row in self.rows(table)
        ]
        connection.register("beneficios", make_arrow_table("beneficios", benefits))
        connection.register("cuits", make_arrow_table("cuits", active_list))
        return connection.execute(get_report_sql(report)).fetchall()


def _read_regular_files(content: bytes) -> list[tuple[str, bytes]] | None:
    try:
        tar = tarfile.open(fileobj=io.BytesIO(gzip.decompress(content)), mode="r:")
        return [
            (member.name, tar.extractfile(member).read())
            for member in tar
            if member.isreg()
        ]
    except (OSError, EOFError, tarfile.TarError):
        return None


@cache
def archives_in(folder: str) -> list[Archive]:
    return [
        Archive(row, _read_regular_files(row["contenido"]))
        for row in read_rows(folder, "paquetes")
    ]


def load_readable_archives(folder: str, by_header: bool = False) -> list[Archive]:
    """Return the readable archives in ascending order of cut-off, then ID."""
    readable = [
        replace(a, by_header=by_header)
        for a in archives_in(folder)
        if a.files is not None
    ]
    return sorted(readable, key=lambda archive: (archive.receipt["corte"], archive.id))


@cache
def per_delivery(folder: str, report: Callable, by_header: bool = False) -> list[tuple]:
    return [
        (a.id, *row)
        for a in load_readable_archives(folder, by_header)
        for row in a.run(report)
    ]
