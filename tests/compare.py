"""Compare a Spark result with reference SQL run on DuckDB over the same tables.

Used by the tests: both results are turned into multisets of rows, floats
compared with a relative tolerance, lists and binaries as values.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

from pyspark.sql import DataFrame


def duckdb_result(sql: str, root: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on DuckDB with every Parquet table of ``root`` as a view."""
    import duckdb

    con = duckdb.connect()
    names = tables or sorted(f[: -len(".parquet")] for f in os.listdir(root) if f.endswith(".parquet"))
    for name in names:
        path = os.path.join(root, f"{name}.parquet").replace("'", "''")
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, dt.datetime | dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def difference(
    spark_rows: list[tuple], sql_rows: list[tuple], digits: int = 10, limit: int = 5
) -> list[str]:
    """Rows found in only one of the two results (at most ``limit`` of each)."""
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    out = [f"spark only: {r}" for r in only_a] + [f"sql only: {r}" for r in only_b]
    if sum(a.values()) != sum(b.values()):
        out.insert(0, f"row counts differ: spark {sum(a.values())}, sql {sum(b.values())}")
    return out
