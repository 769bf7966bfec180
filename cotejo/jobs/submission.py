"""Export the roster's forms as fixed-width files to submit for the next cross-check."""

import codecs
from collections.abc import Collection, Mapping
from unicodedata import category

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_format,
    inline,
    length,
    lit,
    lpad,
    regexp_replace,
    rpad,
    struct,
    substring,
)

from cotejo.catalog import CODE_PAGE
from cotejo.functions.text import (
    build_character_class,
    get_code_page_characters,
    decode,
    encode,
)
from cotejo.sinks.scratch import materialize, create_scratch_folder
from cotejo.sinks.store import Store, replace, create_scratch_store
from cotejo.sources.delivery import read_table
from cotejo.sources.loose import FORM_LAYOUT

SUBMISSION = "submission"
ALTERED_VALUES = "altered_values"

RIGHT_ALIGNED_COLUMNS = ("montoprg", "montoredles")


def _format_as_text(name: str, spark_type: str) -> Column:
    text = (
        date_format(name, "yyyyMMdd")
        if spark_type == "date"
        else col(name).cast("string")
    )
    return text.alias(name)


def _build_unwritable_pattern(code_page: str) -> str:
    """Build a regex matching control characters and characters the code page cannot encode."""
    printable = (
        char for char in get_code_page_characters(code_page) if category(char) != "Cc"
    )
    return f"[^ -~{build_character_class(char for char in printable if not char.isascii())}]"


def _find_altered_values(
    forms: DataFrame, widths: Mapping[str, int], code_page: str
) -> DataFrame:
    """Return the values that are truncated or sanitized on export, each with its output line."""
    values = (
        struct(
            lit(name).alias("column_name"),
            col(name).alias("value"),
            (length(name) > width).alias("was_cut"),
            substring(name, 1, width)
            .rlike(_build_unwritable_pattern(code_page))
            .alias("was_replaced"),
        )
        for name, width in widths.items()
    )
    return forms.select("line_text", inline(array(*values))).where(
        "was_cut OR was_replaced"
    )


def export_forms(
    roster: DataFrame,
    output: Store,
    widths: Mapping[str, int] = FORM_LAYOUT,
    right_aligned: Collection[str] = RIGHT_ALIGNED_COLUMNS,
    code_page: str = CODE_PAGE,
) -> None:
    """Write each distinct form as a fixed-width line, overwriting any previous submission.

    Dates are written as yyyyMMdd and nulls as spaces. Values are truncated to their field width,
    control characters become spaces, and characters the code page cannot encode become question
    marks. ``altered_values`` records every value that was truncated or had characters replaced.
    """
    fields = roster.select(*widths)
    padded_fields = (
        (lpad if name in right_aligned else rpad)(coalesce(name, lit("")), width, " ")
        for name, width in widths.items()
    )
    line_text = regexp_replace(concat(*padded_fields), r"\p{Cc}", " ")
    with create_scratch_folder(output.spark) as scratch:
        forms = materialize(
            fields.distinct()
            .select(*(_format_as_text(*column) for column in fields.dtypes))
            .withColumn(
                "line_text",
                regexp_replace(line_text, _build_unwritable_pattern(code_page), "?"),
            ),
            scratch,
        )
        lines = forms.select(
            encode(col("line_text"), code_page).cast("string").alias("line")
        )
        output.commit(
            {
                SUBMISSION: replace(lines, as_lines=True),
                ALTERED_VALUES: replace(_find_altered_values(forms, widths, code_page)),
            }
        )


def read_submission_lines(
    output: Store, widths: Mapping[str, int] = FORM_LAYOUT, code_page: str = CODE_PAGE
) -> DataFrame:
    """Read the lines of the current submission as decoded ``line_text``."""
    # The text reader drops a file's first three bytes if they look like a byte order mark.
    line_bytes = lpad(
        col("line").cast("binary"), sum(widths.values()), lit(codecs.BOM_UTF8)
    )
    return output.read(SUBMISSION).select(
        decode(line_bytes, code_page).alias("line_text")
    )


def submission_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the roster's forms as fixed-width files and return the lines as they were written."""
    output = create_scratch_store(spark)
    export_forms(read_table(spark, folder, "b00"), output)
    return read_submission_lines(output)
