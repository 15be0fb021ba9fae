"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, in DuckDB's dialect over the raw tables
registered as views under their own names, what the job of the same name in
:mod:`coinlake.plans.queries` returns. The test suite runs both and compares.
The SQL reads zone-aware timestamps as UTC wall-clock time, so the DuckDB
session's time zone must be UTC (its default on a UTC host).
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("coinlake.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def sql(name: str) -> str:
    """The reference SQL of job ``name``, with ``{{other}}`` placeholders
    replaced by the SQL of job ``other``."""
    text = (resources.files("coinlake.plans") / "sql" / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "\n" + sql(m.group(1)).rstrip().rstrip(";") + "\n", text)


def all_sql() -> dict[str, str]:
    return {n: sql(n) for n in names()}
