"""The results of the queries, stated in DuckDB's SQL over views named like the input tables.

The library does not run these statements. They say what a query returns without any concern for
scale, and the tests hold the queries to them. A file may build on others, which it names on
`-- uses:` lines.
"""

from __future__ import annotations

import re
from importlib import resources

_STATEMENTS = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in resources.files(__name__).iterdir()
    if file.name.endswith(".sql")
}


def has_sql(name: str) -> bool:
    """Whether there is a statement for the query `name`."""
    return name in _STATEMENTS


def get_sql(name: str) -> str:
    """One self-contained statement for the query `name`."""
    parts = [
        f"{part} AS MATERIALIZED (\n{_STATEMENTS[part]})"
        for part in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.+)$", _STATEMENTS[name], re.MULTILINE)
    parts = [
        part
        for line in lines
        for used in line.split(", ")
        for part in _resolve_dependencies(used)
    ]
    return list(dict.fromkeys([*parts, name]))
