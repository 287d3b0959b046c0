"""Reference SQL specs for the query results.

Each query has a ``<query>.sql`` file next to its code, containing a straightforward DuckDB implementation that
is not optimised for scale. The tests compare the two. Lines like ``-- uses: a, b`` declare the other specs
that it reads as tables.
"""

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }


def has_spec(name: str) -> bool:
    return name in _load_statements()


def build_spec_sql(name: str) -> str:
    """Build a self-contained query over the raw tables, with the spec and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{spec} AS MATERIALIZED (\n{_load_statements()[spec]})"
        for spec in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of a spec's transitive dependencies in topological order, followed by its own name."""
    direct_deps = [
        dep
        for line in USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(spec for dep in direct_deps for spec in _resolve_dependencies(dep)),
                name,
            ]
        )
    )
