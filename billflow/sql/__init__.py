"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the tables as views named after them and returns
the same rows as the query of that name; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every .sql file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
