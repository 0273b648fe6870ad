"""Reference SQL that defines the expected query results, in the DuckDB dialect.

Each statement lives in the ``sql`` directory of the package that implements the query, and the
tests compare the two results. A ``-- uses: a, b`` directive on the first line declares other
statements that it reads as tables. An ``-- include: a`` directive inlines another statement.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES = re.compile(r"-- uses: (.+)")
_INCLUDE = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def _read_sql(name: str) -> str:
    return _INCLUDE.sub(
        lambda match: _read_sql(match[1]),
        _find_sql_files()[name].read_text(encoding="utf-8"),
    )


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def build_statement(name: str) -> str:
    """Return the named statement as a standalone query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        sql = _read_sql(cte_name)
        uses_match = _USES.match(sql)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            collect_ctes(dependency)
        ctes.setdefault(cte_name, sql)

    collect_ctes(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
