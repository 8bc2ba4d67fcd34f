"""Reference queries for validating job results in DuckDB, loaded from the `.sql` files next to the jobs.

Each file contains one query over the archive tables. A `-- uses: a, b` line declares dependencies on other files,
whose results the query reads as tables.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _extract_identifiers(sql: str) -> list[str]:
    lines = re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE)
    return re.findall(r"\w+", " ".join(lines))


def has_check_sql(name: str) -> bool:
    """Return whether a result has a reference query. Estimates and fitted models do not."""
    return name in _load_sql_files()


def build_check_sql(name: str, sql: str | None = None) -> str:
    """Build a self-contained query from the named file, or from `sql`, with all dependencies inlined as CTEs."""
    queries = _load_sql_files() if sql is None else {**_load_sql_files(), name: sql}
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        if current not in graph:
            graph[current] = _extract_identifiers(queries[current])
            pending.extend(graph[current])
    ctes = ",\n".join(
        f"{cte} AS (\n{queries[cte]})"
        for cte in TopologicalSorter(graph).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
