"""Small test DataFrames for the corpus operators. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba che di fo gu la me ni po ra se ti vu".split()
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]

EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "a text without an id"),
    (None, "another one without"),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "one id"),
    (9005, "but two texts"),
    (
        -7,
        "Ä ΟΣ İ e\u0301 \u0301x 😀\u00a0no\u2003break\x0bVT\x0cFF\x1cFS\x00 it's <|endoftext|>!",
    ),
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
_CONFLICTING_COLUMNS = (
    "row row_key node bucket size score scores views words seed position spans fingerprint digest "
    "component component_id start length ids weight host path rule verdict vector copies kept a.b"
)


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS.split(), lit("extra")))


def documents(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with conflicting extra columns and some null metadata."""

    def make_metadata(n_chars: int) -> tuple:
        return (
            ("en", f"site{n_chars % 3}", n_chars) if n_chars % 9 else (None, None, None)
        )

    rows = [(doc_id, text, *make_metadata(len(text or ""))) for doc_id, text in texts]
    return with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))


def prose(rng: random.Random, n_words: int) -> str:
    words = rng.choices(
        WORDS, [1 / (rank + 5) for rank in range(len(WORDS))], k=n_words
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", "", ",", "."]) for word in words
    )


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    words = prose(rng, n_words).split()
    return rng.choice(
        [
            "!!! ".join(words).upper(),
            " ".join(word + rng.choice(["##", "$$", "@@"]) for word in words),
            " ".join([words[0]] * n_words),
        ]
    )


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def is_native_plan(plan: str) -> bool:
    return not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
