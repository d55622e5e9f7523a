"""Reference SQL for the named queries, one ``.sql`` file per query in ``sql/``.

Each file states a query's result in plain SQL over the tables registered
as views under their names (``statements``, ``nt_lines``, ...), written for
DuckDB. Tests run both the Spark query and its SQL on small tables and
compare the results; the SQL is never used to compute anything at scale.
"""

from __future__ import annotations

from importlib import resources


def all_queries() -> dict[str, str]:
    """Query name to SQL text for every ``sql/<name>.sql`` file."""
    folder = resources.files("rdfscope.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }


def query(name: str) -> str:
    return all_queries()[name]
