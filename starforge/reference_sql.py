"""Reference SQL for the warehouse's queries, used to test the Spark jobs.

Each query may have a DuckDB-dialect ``.sql`` file in a ``sql`` folder beside
the module that implements it.  A file may include another query's SQL as a
subquery by writing ``{{name}}``; :func:`reference_sql` expands these.  The
SQL reads the input tables by name, so the caller registers them as views.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = [_HERE / "sources" / "sql", _HERE / "plans" / "sql"]
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _path(name: str) -> Path | None:
    for folder in _FOLDERS:
        p = folder / f"{name}.sql"
        if p.exists():
            return p
    return None


def expand_includes(text: str) -> str:
    """``text`` with every ``{{name}}`` replaced by that query's SQL (comments dropped)."""

    def expand(m: re.Match) -> str:
        body = reference_sql(m.group(1))
        return "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))

    return _INCLUDE.sub(expand, text).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """SQL text of query ``name`` with every ``{{other}}`` include expanded."""
    p = _path(name)
    if p is None:
        raise KeyError(f"no reference SQL for {name}")
    return expand_includes(p.read_text())


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))
