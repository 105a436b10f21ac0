"""Reference implementations of the queries in plain DuckDB SQL.

Each ``<name>.sql`` is stored next to its query and is written for clarity, not speed; the tests
compare their results. A ``-- uses: a, b`` directive lists other SQL files to include as CTEs,
and a ``{{name}}`` placeholder expands to another full statement, to run it on modified input.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_NESTED_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def has_statement(name: str) -> bool:
    """Return whether ``name`` has reference SQL; estimates and models cannot be expressed in it."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build the SQL for ``name`` over the input tables, with all its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return _NESTED_PLACEHOLDER.sub(
        lambda match: build_statement(match[1]), f"WITH {ctes}\nSELECT * FROM {name}"
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_DIRECTIVE.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
