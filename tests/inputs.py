"""Test input builders. All people, documents and malformed files are synthetic."""

import gzip
import io
import random
import tarfile
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cotejo.catalog import BENEFIT_TABLES, FORM_WIDTHS, TABLES, names
from cotejo.sources.delivery import STORED_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def stored_columns(table: str) -> dict[str, str]:
    return dict(column.split() for column in STORED_SCHEMAS[table].split(","))


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in stored_columns(table).items()}
    )
    numbered_rows = [
        {"line_no": line_no} | row for line_no, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def write_tables(
    directory: Path, row_group_size: int | None = None, **tables: Iterable[dict]
) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    directory.mkdir(exist_ok=True)
    for table in STORED_SCHEMAS:
        arrow_table = make_arrow_table(table, tables.get(table, []))
        pq.write_table(
            arrow_table, directory / f"{table}.parquet", row_group_size=row_group_size
        )
    return str(directory)


def records(columns: str, *rows: Sequence) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_table_file(table: str, *rows: dict) -> bytes:
    """Build a tab-separated delivery file with a header and the given rows."""
    columns = names(TABLES[table])
    lines = [
        columns,
        *([str(row.get(column, "")) for column in columns] for row in rows),
    ]
    return "".join("\t".join(line) + "\r\n" for line in lines).encode("cp1252")


def make_tar(files: dict[str, bytes | None]) -> bytes:
    """Build an uncompressed tar archive. Entries whose content is None become directories."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as tar:
        for name, content in files.items():
            member = tarfile.TarInfo(name)
            member.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            member.size = len(content or b"")
            tar.addfile(member, io.BytesIO(content or b""))
    return buffer.getvalue()


def make_archive(files: dict[str, bytes | None]) -> bytes:
    return gzip.compress(make_tar(files), mtime=0)


def make_package(
    package_id: int, content: bytes, office: str = "A", month: int = 1, day: int = 0
) -> dict:
    return {
        "paquete_id": package_id,
        "oficina": office,
        "corte": date(2022, month, 1),
        "nombre": "entrega.tar.gz",
        "recibido": datetime(2023, 1, 1, tzinfo=UTC) + timedelta(days=day),
        "contenido": content,
    }


_DATE_TEXTS = [
    "2021-12-31",
    "2022-01-15",
    " 2022-06-30 ",
    "2022-07-01",
    "2021-02-30",
    "0000-00-00",
    "31/01/2021",
    "2021-07",
    "",
]
_AMOUNT_TEXTS = [
    "10",
    "40000.25",
    "45000",
    "70981",
    "70981.001",
    " 80000 ",
    "+90000.5",
    "-5",
    "9",
    "1,5",
    "1e9",
    "NaN",
    "",
    ".5",
]
_PLACES = [
    "Peña",
    "PENA",
    " peña ",
    "El Río",
    "el-rio",
    "TOTAL",
    "",
    "a\tb",
    'the "Ford"',
    "#1",
    "-",
]
_VALUE_POOLS = {
    ("id_persona", "bigint"): [*range(1, 70), *[7] * 25, -3, 0],
    ("qid", "bigint"): range(1, 90),
    ("cuit", "bigint"): [
        0,
        5,
        -20123456786,
        20123456786,
        20123456787,
        *range(10**10, 10**10 + 150),
    ],
    ("ndoc", "bigint"): [0, -1, 12345678, 12345678, *range(1000, 1060)],
    ("monto", "double"): [
        10.0,
        40000.25,
        45000.0,
        70981.0,
        70981.01,
        160000.0,
        0.0,
        -20.5,
        float("nan"),
        float("inf"),
    ],
    "date": [date(1980, 1, 1), date(1980, 1, 2), date(1900, 1, 1), date(2022, 7, 1)],
    "monto": _AMOUNT_TEXTS,
    "valuacion": _AMOUNT_TEXTS,
    "base": ["100", "100", "100", "101", "105", "0105", " 105 ", "105.0", "S/D"],
    "periodo_base": [
        "202111",
        "202112",
        "202201",
        "202202",
        "202206",
        " 202206",
        "202213",
        "2021-07",
    ],
    "sexo_origen": ["M", "F", "f ", "X"],
    "sexo": ["1", "2", "01", " 2", "3", "x"],
    "deno": [
        "PEÑA ANA MARÍA",
        "pena ana maria",
        "PEÑA ANA MARIO",
        "RÍOS JUAN",
        "RIOS JUANA",
        "AL",
        ".",
    ],
    "apellido_orig": ["Peña", "PENA ", "Ríos", "RIO", "A", "-"],
    "nombre_orig": ["Ana María", "ANA MARI", "Juan", ""],
    "ndoc_orig": ["12.345.678", "1001", "001002", "1.003", "x", "0"],
    "nro_formulario": [f"{number:09d}" for number in range(30)]
    + [" 000000001", " ", "NA"],
    "dominio": [
        f"{plate}{number}" for plate in ("AB", "ab-", " A B") for number in range(15)
    ]
    + ["", "--"],
    "partida": [str(number) for number in range(40)],
    "cuit_soc": [
        f"{prefix}{dash}12345678{dash}1"
        for prefix in range(30, 55)
        for dash in ("", "-")
    ]
    + ["S/D", "301"],
    "tabla": BENEFIT_TABLES,
    "prov_actividad": _PLACES,
    "localidad": _PLACES + ["two\nlines", "carriage\rreturn"],
    "prov_orig": ["Sur", "SUR "],
    "calle": ["Av. Sol", "AV SOL"],
    "numero": ["7", "007", "7", "S/N"],
    "ffall": _DATE_TEXTS,
    "fecha_titu_desde": _DATE_TEXTS,
    "fecha_ingreso": _DATE_TEXTS,
    "fecha_egreso": _DATE_TEXTS,
    "string": ["01", "1", "02"],
}
_ROW_COUNTS = {
    "b00": 150,
    "datos": 90,
    "empleo_dependiente": 250,
    "beneficios": 350,
    "personas_juridicas": 30,
    "fallecidos": 30,
    "padron_automotores": 150,
    "inmuebles": 70,
    "cuits": 120,
}
_EDGE_CASE_FIELDS = [
    "",
    "NA",
    " NA",
    "#N/A N/A",
    '"NULL"',
    '"a\tb"',
    '"say ""hi"""',
    '""',
    'in""side',
    "back\\",
    "€ “x”",
    " 007 ",
    "12.0",
    "9223372036854775808",
    '"7"',
    '"closed"early',
]


def _get_value_pool(name: str, dtype: str) -> Sequence:
    return (
        _VALUE_POOLS.get((name, dtype))
        or (dtype == "string" and _VALUE_POOLS.get(name))
        or _VALUE_POOLS[dtype]
    )


def _messy_rows(table: str, rng: random.Random) -> list[dict]:
    def sample_value(name: str, dtype: str):
        return (
            None
            if name != "tabla" and rng.random() < 0.12
            else rng.choice(_get_value_pool(name, dtype))
        )

    columns = {
        name: dtype
        for name, dtype in stored_columns(table).items()
        if name != "line_no"
    }
    rows = [
        {name: sample_value(name, columns[name]) for name in columns}
        for _ in range(_ROW_COUNTS[table])
    ]
    rows += rng.choices(rows, k=len(rows) // 8)
    line_numbers = rng.sample(range(1, 3 * len(rows)), len(rows))
    return [row | {"line_no": line_no} for row, line_no in zip(rows, line_numbers)]


def _encode_lines(lines: list[str], rng: random.Random, encoding: str) -> bytes:
    newline = rng.choice(["\n", "\r\n"])
    return (newline.join(lines) + rng.choice([newline, newline, ""])).encode(encoding)


def _messy_lines(table: str, rng: random.Random) -> list[str]:
    def sample_field(name: str, dtype: str) -> str:
        if rng.random() < 0.12:
            return rng.choice(_EDGE_CASE_FIELDS)
        if dtype == "long":
            return str(rng.randrange(1, 12))
        pool = _DATE_TEXTS if dtype == "date" else _get_value_pool(name, "string")
        return rng.choice([text for text in pool if text.isprintable()])

    schema = list(TABLES[table])
    drift = rng.random()
    if drift < 0.12:
        schema.insert(
            rng.randrange(1, len(schema)), (rng.choice(["modelo", "base"]), "string")
        )
    elif drift < 0.2:
        schema[-1] = ("renamed", "string")
    lines = ["\t".join(f" {name.upper()}  " for name, _ in schema)]
    for _ in range(rng.choice([0, 4, 9, 18, 18])):
        values = [sample_field(name, dtype) for name, dtype in schema]
        row_variants = [values] * 12 + [
            values[:-1],
            [*values, "extra"],
            [],
            [" "],
            [""] * len(values),
        ]
        lines += ["\t".join(rng.choice(row_variants))] * rng.choice([1, 1, 1, 2])
    return lines


def _messy_archive(rng: random.Random) -> bytes:
    files = {
        "DATOS": None,
        "DATOS/nota.txt": b"in a misleading folder",
        "datos.txt": b"x\ny\n",
    }
    for table in rng.sample(list(TABLES), 28):
        name = rng.choice([f"{table}.txt", f"salida/OF1_{table}_v1.txt"])
        files[name] = (
            b""
            if rng.random() < 0.05
            else _encode_lines(_messy_lines(table, rng), rng, "cp1252")
        )
        if rng.random() < 0.1:
            files[f"ANEXO_{table}_PNC.txt"] = _encode_lines(
                _messy_lines("PNC", rng), rng, "cp1252"
            )
    return make_archive(files)


def _messy_packages(rng: random.Random) -> list[dict]:
    archives = [_messy_archive(rng) for _ in range(8)]
    archives += [
        archives[0],
        archives[0],
        make_archive({}),
        b"",
        b"",
        b"not gzip",
        archives[1][:-30],
    ]
    rng.shuffle(archives)
    offices = ["A", "B", "c/d=e"]
    return [
        make_package(
            package_id,
            content,
            rng.choice(offices),
            rng.randint(1, 3),
            rng.randrange(9),
        )
        | {"nombre": rng.choice(["entrega.tar.gz", "../_odd name: [1].tgz"])}
        for package_id, content in enumerate(archives, start=-1)
    ]


def _messy_loose_files(rng: random.Random) -> list[dict]:
    def make_form_line() -> str:
        values = [
            rng.choice(["", "NA", "007", "€ñ", "\tx", '"q"']) for _ in FORM_WIDTHS
        ]
        values[1] = rng.choice([*_VALUE_POOLS["nro_formulario"][10:], "999"])
        values[4] = rng.choice(["19800131", "19800231", "00000000", ""])
        line = "".join(
            value[:width].ljust(width) for value, width in zip(values, FORM_WIDTHS)
        )
        return rng.choice(
            [line, line, line + "overflow", line[:20], line[:200], "", " "]
        )

    def make_cuit_lines(header: str) -> list[str]:
        values = ["20123456786", " 007 ", '"12"', "20-1-3", "NA", "", '"a\tb"']
        return [
            header,
            *("\t".join(rng.choices(values, k=rng.randint(1, 3))) for _ in range(15)),
        ]

    files = [
        (file_type, b"") for file_type in ("envio", "b00", "b00_sin_titulo", "cuits")
    ]
    for header in ("cuit\tx", ' a\t" CUIT "\tcuit', "no\tsuch\tcolumn", ""):
        roster_lines = _messy_lines("B00", rng)
        files += [
            (
                "envio",
                _encode_lines([make_form_line() for _ in range(12)], rng, "cp1252"),
            ),
            ("b00", _encode_lines(_messy_lines("B00", rng), rng, "utf-8")),
            (
                "b00_sin_titulo",
                _encode_lines(roster_lines[rng.randrange(2) :], rng, "utf-8"),
            ),
            ("cuits", _encode_lines(make_cuit_lines(header), rng, "utf-8")),
        ]
    return [
        {
            "archivo_id": file_id,
            "tipo": file_type,
            "nombre": "_same name.gz",
            "contenido": content,
        }
        for file_id, (file_type, content) in enumerate(files)
    ]


def messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables from small pools of edge-case values, so collisions are common."""
    rng = random.Random(seed)
    codes = records(
        "tabla codigo descripcion",
        ("TCA_100", "100", "Zeta"),
        ("TCA_100", "100", "Ábaco"),
        ("TCA_100", "105", None),
        ("TCA_100", None, "none"),
        ("TCA_200", "01", "Sur"),
        ("TCA_5249", "1", "Uno"),
        ("TCA_302", "101", "another list"),
    )
    tables = {table: _messy_rows(table, rng) for table in _ROW_COUNTS}
    tables["b00"] += [form | {"id_persona": None} for form in tables["b00"][:40]]
    tables["datos"] += records("id_persona", (101,), (102,))
    tables["empleo_dependiente"] += records(
        "line_no id_persona cuit_empleador periodo_base monto",
        (1001, 101, "1", "202201", 800000.0),
        (1002, 101, "1", "202201", 8000.0),
        (1003, 102, "1", "202201", 800000.0),
        (1004, 102, "1", "202201", None),
    )
    return tables | {
        "tca": codes,
        "paquetes": _messy_packages(rng),
        "archivos": _messy_loose_files(rng),
        "cuits_oficinas": [
            {
                "oficina": rng.choice(["A", "c/d=e", "Z"]),
                "cuit": rng.choice([None, *range(14)]),
            }
            for _ in range(30)
        ],
    }
