"""Reference SQL for the queries, written for DuckDB over the same tables.

Each ``<query>.sql`` states what one query returns in plain SQL over views
named after the input tables.  Shared steps (``parsed_lines``,
``banded_lines``, ``current_rows`` and others) live in their own files and are
prepended as common table expressions when a query names them.  The test
suite runs these statements in DuckDB and compares them with the Spark
queries.
"""

from __future__ import annotations

from importlib import resources

# Shared steps in dependency order: a later one may read an earlier one.
SHARED_STEPS = ("parsed_lines", "banded_lines", "observation_dimensions", "dated_lines", "exported_hours", "current_rows", "placed_readings")


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in SHARED_STEPS)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``, shared steps included."""
    body = _text(name)
    needed: list[str] = []
    for step in reversed(SHARED_STEPS):
        if step in body or any(step in _text(n) for n in needed):
            needed.insert(0, step)
    if not needed:
        return body
    ctes = ",\n".join(f"{step} AS (\n{_text(step)}\n)" for step in needed)
    return f"WITH {ctes}\n{body}"
