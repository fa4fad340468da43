"""Reference implementations of the queries in plain DuckDB SQL, used to test the Spark jobs.

The files in ``sql`` favour clarity over scalability. A file may reference another by name;
``read_sql_definition`` inlines those dependencies as common table expressions.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def list_sql_definitions() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def read_sql_definition(name: str) -> str:
    """Return the named query as one self-contained SQL statement over views named after the input tables."""
    sql_by_name = {
        sql_name: (_SQL_DIR / f"{sql_name}.sql").read_text(encoding="utf-8")
        for sql_name in list_sql_definitions()
    }
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[current]))
            & set(sql_by_name)
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
