"""Reference SQL for validating report output on small datasets with DuckDB.

Each report's query is in ``sql/<function name>.sql`` next to its module. It uses naive joins and
shares no code with the Spark plan. Two macro forms keep the files readable: ``@name`` inlines the
query in ``plans/sql/name.sql``, and ``@macro(column)`` parses or normalizes a value.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_SQL_MACROS = {
    "integer": r"try_cast(regexp_extract({0}, '^ *([+-]?\d+) *$', 1) AS BIGINT)",
    "number": r"try_cast(regexp_extract({0}, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE)",
    "date": (
        r"CASE WHEN regexp_full_match({0}, ' *\d\d\d\d-\d\d-\d\d *') AND trim({0}) >= '0001' "
        r"THEN try_cast(trim({0}) AS DATE) END"
    ),
    "period": r"nullif(regexp_extract({0}, '^ *(\d\d\d\d(0[1-9]|1[0-2])) *$', 1), '')",
    "finite": "CASE WHEN isfinite({0}) THEN {0} END",
    "fold": (
        "nullif(trim(regexp_replace("
        "translate(upper({0}), 'ÁÉÍÓÚÜÑ', 'AEIOUUN'), '[^A-Z0-9]+', ' ', 'g')), '')"
    ),
    "plate": "nullif(upper(regexp_replace({0}, '[^A-Za-z0-9]', '', 'g')), '')",
}


def expand_macros(sql: str) -> str:
    """Return the SQL with all macros expanded recursively."""

    def expand_match(match: re.Match) -> str:
        name, column = match.groups()
        if column:
            return _SQL_MACROS[name].format(column)
        sql_file = files("cotejo.plans") / "sql" / f"{name}.sql"
        return f"(\n{expand_macros(sql_file.read_text(encoding='utf-8'))})"

    return re.sub(r"@(\w+)(?:\(([\w.]+)\))?", expand_match, sql)


def get_report_sql(report: Callable) -> str | None:
    """Return a report's SQL over views named after the input tables, or None if it has none."""
    package = report.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{report.__name__}.sql"
    return (
        expand_macros(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
