"""Strict parsers for values delivered as text. Unparseable values become null.

Arguments named ``text`` or ``amount`` are column names or SQL expressions. The ``*_sql`` variants
return SQL strings, so that a sixty-column projection can be built in a single JVM call.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnan

from cotejo.catalog import SPARK_TYPE_BY_KIND

# Strings that represent missing values in delivered files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A cast alone is too permissive (1e5, NaN, 2021-07) and is slow on invalid values.
_PATTERN_BY_KIND = {
    "long": "[+-]?[0-9]+",
    "number": "[+-]?[0-9]+(?:[.][0-9]+)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_PERIOD_PATTERN = "[0-9]{4}(?:0[1-9]|1[0-2])"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format values as a comma-separated list of SQL string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def _cast_sql(text: str, pattern: str, spark_type: str) -> str:
    return rf"if({text} RLIKE r'^ *{pattern} *\z', try_cast(trim({text}) AS {spark_type}), NULL)"


def is_present_sql(text: str) -> str:
    """Build an SQL predicate that is true if the field is not a missing-value marker."""
    return f"{text} NOT IN ({to_sql_literals(MISSING_MARKERS)})"


def parse_field_sql(text: str, kind: str) -> str:
    """Build SQL to parse a field as a catalog type. Strings stay verbatim, with leading zeros."""
    if kind == "string":
        return f"if({is_present_sql(text)}, {text}, NULL)"
    return _cast_sql(text, _PATTERN_BY_KIND[kind], SPARK_TYPE_BY_KIND[kind])


def as_integer(text: str) -> Column:
    return expr(parse_field_sql(text, "long"))


def as_number(text: str) -> Column:
    return expr(parse_field_sql(text, "number"))


def as_date(text: str) -> Column:
    return expr(parse_field_sql(text, "date"))


def as_period(text: str = "periodo_base") -> Column:
    """Parse a yyyyMM string into an integer period with the same digits."""
    return expr(_cast_sql(text, _PERIOD_PATTERN, "int"))


def date_to_period(date: str) -> Column:
    return expr(f"year({date}) * 100 + month({date})")


def format_period(period: str) -> Column:
    """Format an integer period as a yyyyMM string."""
    return expr(f"lpad(string({period}), 6, '0')")


def period_to_month_index(period: str) -> Column:
    """Convert an integer period to an index in which consecutive months differ by one."""
    return expr(f"{period} div 100 * 12 + pmod({period}, 100)")


def code_equals(text: str, code: int) -> Column:
    """Check whether a code parses to the given integer; false if it is null or unparseable."""
    # contains() can be pushed down to Parquet and also short-circuits the regex for nearly all rows.
    return expr(
        f"contains({text}, '{abs(code)}') AND {parse_field_sql(text, 'long')} <=> {code}"
    )


def period_equals(period: int, text: str = "periodo_base") -> Column:
    """Check whether a yyyyMM string equals the given period, allowing Parquet predicate pushdown."""
    return expr(text).contains(f"{period:06d}") & (as_period(text) == period)


def nan_to_null(amount: str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return expr(f"nanvl({amount}, NULL)")


def exceeds(amount: str, limit: float) -> Column:
    """Check whether an amount is strictly above the limit; false if it is null or NaN."""
    value = expr(amount)
    return (value > limit) & ~isnan(value) & value.isNotNull()


def finite(amount: str) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    return expr(f"if(abs({amount}) < double('inf'), {amount}, NULL)")
