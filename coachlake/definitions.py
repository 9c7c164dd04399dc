"""Reference SQL implementations of the jobs, for DuckDB.

In each package, `sql/<job>.sql` defines the job's expected result, favouring simplicity over
scalability. Tests compare the Spark jobs against these queries. A file that starts with
`-- uses: a, b` can reference the queries `a` and `b` as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_query_names() -> list[str]:
    return sorted(_SQL_FILES)


def build_query(name: str) -> str:
    """Build a self-contained query over the source tables, with dependencies inlined as CTEs."""
    queries = {}
    _collect_query_parts(name, queries)
    main_query = queries.pop(name)
    if not queries:
        return main_query
    ctes = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{main_query}\n)"


def _collect_query_parts(name: str, queries: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    uses_match = re.match(r"-- uses: (.*)", sql)
    for dependency in uses_match[1].split(", ") if uses_match else []:
        _collect_query_parts(dependency, queries)
    queries.setdefault(name, sql)
