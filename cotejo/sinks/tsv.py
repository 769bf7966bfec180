"""TSV output that preserves values exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# By default Spark trims values, writes empty strings as "", escapes with a backslash and quotes a
# line that starts with the comment character. Values with line breaks are always quoted.
WRITE_OPTIONS = {
    "sep": "\t",
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "comment": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 250_000,
}
READ_OPTIONS = {
    "sep": "\t",
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "multiLine": True,
}

_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+")++'


def write_tsv(df: DataFrame, path: str, partition_columns: Sequence[str] = ()) -> None:
    """Write UTF-8 TSV files with headers, optionally partitioned by ``partition_columns``.

    Only values containing a tab, a double quote or a line break are quoted.
    """
    df.write.options(**WRITE_OPTIONS).partitionBy(*partition_columns).csv(path)


def read_written_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw ``line_text`` of every record written by ``write_tsv``, excluding headers.

    Quoted values may span lines, so each file is read whole. The writer limits the file size.
    """
    return (
        spark.read.text(path, wholetext=True)
        .selectExpr(
            f"posexplode(regexp_extract_all(value, r'{_RECORD_PATTERN}', 0)) AS (place, line_text)"
        )
        .where("place > 0")
        .select("line_text")
    )
