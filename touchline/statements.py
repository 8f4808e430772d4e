"""Reference SQL statements, run in DuckDB to produce the expected results for query tests.

Each package keeps its statements in `sql/<name>.sql`. One statement can select from another by
that name, as if it were a view.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql)
        if has_statement(name)
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_definitions()[name]), name)
    ]


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists. Estimates and models have none."""
    return name in _load_definitions()


def inline_dependencies(sql: str) -> str:
    """Prepend every named statement that `sql` depends on as a CTE."""
    ctes = [
        f"{name} AS (\n{_load_definitions()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"answer AS (\n{sql}\n)"])
        + "\nSELECT * FROM answer"
    )


def get_statement(name: str) -> str:
    """Return the named statement as a single query over the input tables."""
    return inline_dependencies(_load_definitions()[name])
