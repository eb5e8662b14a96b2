"""Reference SQL for validating query results against another engine (DuckDB).

Each statement lives in `sql/<result name>.sql` next to the query's code. It reads the input tables as
views and may reference other results by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parents[1].glob("**/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_result_names() -> list[str]:
    """Return the names of all results that have reference SQL."""
    return list(_load_statements())


def build_expected_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named result, with its dependencies as CTEs."""
    statements = _load_statements()
    dependencies = {}
    pending = [name]
    while pending:
        result_name = pending.pop()
        dependencies[result_name] = sorted(
            statements.keys()
            & _TABLE_REFERENCE_PATTERN.findall(statements[result_name])
        )
        pending += [
            dependency
            for dependency in dependencies[result_name]
            if dependency not in dependencies
        ]
    ordered_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{result_name} AS MATERIALIZED (\n{statements[result_name]})"
        for result_name in ordered_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
