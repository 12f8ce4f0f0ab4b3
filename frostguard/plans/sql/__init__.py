"""Reference SQL (DuckDB dialect) stating what some queries return, for tests.

Each ``<query>.sql`` file reads the source tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return dict(sorted(out.items()))
