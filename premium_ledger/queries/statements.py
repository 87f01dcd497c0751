"""Load the DuckDB SQL reference implementation of each query, which tests use for expected results.

A statement reads the business tables as views. It can also depend on other statements by listing their
file names in a ``-- uses:`` comment. Upload statements need the file contents as two additional
views, ``upload_files`` and ``upload_rows``, because SQL cannot open a workbook.
"""

import re
from pathlib import Path


def _read_sql(name: str) -> str:
    [path] = Path(__file__).parent.glob(f"*/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    names = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
    )
    return [
        dependency
        for name in names
        for dependency in (*_resolve_dependencies(_read_sql(name)), name)
    ]


def inline_dependencies(sql: str) -> str:
    """Return ``sql`` with its transitive dependencies prepended as materialized CTEs."""
    ctes = (
        f"{name} AS MATERIALIZED (\n{_read_sql(name)}),"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    )
    return "\n".join(["WITH", *ctes, f"result AS (\n{sql})", "SELECT * FROM result"])


def statement(name: str) -> str:
    """Load ``<name>.sql`` and inline its dependencies to produce a runnable statement."""
    return inline_dependencies(_read_sql(name))
