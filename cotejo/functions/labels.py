"""Column expressions that format flags and codes for reports."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, when

from cotejo.functions.values import code_equals, to_sql_literals


def yes_no(flag: str) -> Column:
    """Format a boolean column as Si or No, keeping its name; null maps to No."""
    return expr(f"if({flag}, 'Si', 'No') AS {flag}")


def any_flag_set(flags: Iterable[str]) -> Column:
    return expr(" OR ".join(flags))


def concat_true_flag_names(flags: Iterable[str]) -> Column:
    """Return the comma-separated names of the flag columns that are true."""
    return concat_ws(",", *(expr(f"if({flag}, '{flag}', NULL)") for flag in flags))


def explode_literals(values: Iterable[str]) -> Column:
    """Explode a list of string literals into one row per value."""
    return expr(f"explode(array({to_sql_literals(values)}))")


def sex_label(code: str = "sexo") -> Column:
    """Map code 1 to M and anything else, including null, to F, matching the official reports."""
    return when(code_equals(code, 1), "M").otherwise("F")


def strict_sex_label(code: str = "sexo") -> Column:
    """Map code 1 to M, code 2 to F and anything else to null."""
    return when(code_equals(code, 1), "M").when(code_equals(code, 2), "F")
