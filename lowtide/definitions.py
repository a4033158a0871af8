"""Load the reference SQL definitions stored alongside the jobs.

Each is a DuckDB query for a job's result with default parameters, written for readability rather than scale. They
document the jobs and provide the expected results in tests. A header line such as ``-- uses: clean_bars`` declares
dependencies on other definitions, which can then be read as tables.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_definition(name: str) -> bool:
    return name in _load_sql_definitions()


def get_definition(name: str) -> str:
    """Build a self-contained query over the input tables for the named definition, with its dependencies as CTEs."""
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        header = re.match(r"-- uses: (.*)", _load_sql_definitions()[current])
        graph[current] = header[1].split(", ") if header else []
        pending += [
            dependency for dependency in graph[current] if dependency not in graph
        ]
    ctes = [
        f"{node} AS MATERIALIZED (\n{_load_sql_definitions()[node]})"
        for node in TopologicalSorter(graph).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
