"""Comparing a Spark result with a DuckDB reference result.

Used by the test suite; kept in the library so users can check their own
queries the same way.  Rows are compared as multisets; doubles match within
nine significant digits and NaN matches NaN.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame


def _normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_normalize(v) for v in value)
    if hasattr(value, "item"):
        return _normalize(value.item())
    return value


def normalized_rows(rows) -> Counter:
    return Counter(tuple(_normalize(v) for v in row) for row in rows)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duckdb_rows(sql: str, tables: dict[str, str]) -> list[tuple]:
    """Run ``sql`` in a private in-process DuckDB with one view per Parquet table."""
    import duckdb

    con = duckdb.connect()
    try:
        for name, path in tables.items():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def mismatch(actual: list[tuple], expected: list[tuple], limit: int = 5) -> str | None:
    """None when both row multisets agree, else a short description of the difference."""
    a, e = normalized_rows(actual), normalized_rows(expected)
    if a == e:
        return None
    extra = list((a - e).elements())[:limit]
    missing = list((e - a).elements())[:limit]
    return f"{sum(a.values())} rows vs {sum(e.values())} expected; unexpected {extra}; missing {missing}"
