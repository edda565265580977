"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the named query over DuckDB (or any
engine) views named after the tables. They are independent statements of
what the Spark plans return and back the comparison tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("cadenza.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
