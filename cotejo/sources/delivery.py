"""The interface that reports use to read a delivery's tables."""

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cotejo.catalog import (
    BENEFIT_TABLES,
    DATA_TABLES,
    EMPLOYMENT_TABLE,
    PENSIONS_TABLE,
    PERSON,
    to_ddl,
    fields,
    names,
)
from cotejo.functions.values import as_number
from cotejo.operators.groups import union_by_name
from cotejo.operators.joins import drop_null_keys

# Schemas of the Parquet input tables. beneficios is the union of the four benefit registries.
STORED_SCHEMAS = {
    "b00": to_ddl(DATA_TABLES["B00"]),
    "datos": to_ddl(DATA_TABLES["DATOS"]),
    "empleo_dependiente": to_ddl(
        fields("line_no:long") + DATA_TABLES[EMPLOYMENT_TABLE]
    ),
    "beneficios": to_ddl(fields("""
        line_no:long tabla id_persona:long base periodo_base monto tbene ley_aplicada desc_bene
        tipo_prestacion tipo_ben
    """)),
    "personas_juridicas": to_ddl(DATA_TABLES["PERSONAS_JURIDICAS"]),
    "fallecidos": to_ddl(DATA_TABLES["FALLECIDOS"]),
    "padron_automotores": to_ddl(DATA_TABLES["PADRON_AUTOMOTORES"]),
    "inmuebles": to_ddl(DATA_TABLES["INMUEBLES"]),
    "cuits": "cuit bigint",
    "cuits_oficinas": "oficina string, cuit bigint",
    "tca": "tabla string, codigo string, descripcion string",
    "paquetes": (
        "paquete_id bigint, oficina string, corte date, nombre string, recibido timestamp, "
        "contenido binary"
    ),
    "archivos": "archivo_id bigint, tipo string, nombre string, contenido binary",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from an input folder using its declared schema."""
    return spark.read.schema(STORED_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


class Delivery(ABC):
    """One or more deliveries, each holding the registry records returned for a roster.

    ``scope`` names the columns that identify a delivery. Reports group and join on the ``person``
    key, which includes them, so one plan can process many deliveries without mixing their rows.
    """

    scope: tuple[str, ...] = ()

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return a catalog table with scope columns, ``line_no`` if stored, and typed columns."""

    def numbered(self, name: str) -> DataFrame:
        """Like ``table``, but always include ``line_no``, the record's position in its file."""
        return self.table(name)

    @abstractmethod
    def listings(self, tables: Collection[str]) -> DataFrame:
        """Return the ``person`` key and ``tabla`` of every record in the given catalog tables."""

    def scopes(self) -> DataFrame | None:
        """Return one row of scope columns per delivery, or None for a single delivery."""
        return None

    @property
    def person(self) -> list[str]:
        return [*self.scope, PERSON]

    @property
    def roster(self) -> DataFrame:
        return self.table("B00")

    @property
    def members(self) -> DataFrame:
        """The distinct people on the roster."""
        return drop_null_keys(self.roster.select(*self.person), PERSON).distinct()

    @property
    def identities(self) -> DataFrame:
        return self.table("DATOS")

    @property
    def jobs(self) -> DataFrame:
        return self.table(EMPLOYMENT_TABLE)

    @property
    def pensions(self) -> DataFrame:
        return self.table(PENSIONS_TABLE)

    @property
    def vehicles(self) -> DataFrame:
        return self.table("PADRON_AUTOMOTORES")

    @property
    def properties(self) -> DataFrame:
        return self.table("INMUEBLES")

    @property
    def company_ties(self) -> DataFrame:
        return self.table("PERSONAS_JURIDICAS")

    @property
    def deaths(self) -> DataFrame:
        return self.table("FALLECIDOS")


class StoredDelivery(Delivery):
    """A single large delivery, already unpacked into a folder of Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def stored(self, name: str) -> DataFrame:
        """Read one of the folder's tables without transforming it."""
        return read_table(self.spark, self.folder, name)

    def table(self, name: str) -> DataFrame:
        if name not in BENEFIT_TABLES:
            return self.stored(name.lower())
        return self.benefits.where(f"tabla = '{name}'").select(
            "line_no", *names(DATA_TABLES[name])
        )

    def numbered(self, name: str) -> DataFrame:
        df = self.table(name)
        if "line_no" in df.columns:
            return df
        return df.selectExpr("_metadata.row_index + 1 AS line_no", "*")

    def listings(self, tables: Collection[str]) -> DataFrame:
        dfs = [
            self.stored(name.lower()).selectExpr(PERSON, f"'{name}' AS tabla")
            for name in tables
            if name not in BENEFIT_TABLES
        ]
        if benefit_tables := [name for name in tables if name in BENEFIT_TABLES]:
            dfs.append(
                self.benefits.where(col("tabla").isin(benefit_tables)).select(
                    PERSON, "tabla"
                )
            )
        return union_by_name(*dfs)

    @property
    def benefits(self) -> DataFrame:
        """All benefit registries, distinguished by ``tabla``, with ``monto`` parsed as a number."""
        return self.stored("beneficios").withColumn("monto", as_number("monto"))

    @property
    def active_list(self) -> DataFrame:
        return self.stored("cuits")

    @property
    def code_lists(self) -> DataFrame:
        return self.stored("tca")
