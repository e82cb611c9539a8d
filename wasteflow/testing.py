"""Helpers for comparing a job's result with reference SQL run on DuckDB.

Used by the test-suite; kept in the package so users can check their own
jobs the same way.
"""

from __future__ import annotations

import decimal
import math

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("d", format(v.normalize(), "f") if v == v.to_integral_value() else str(v.normalize()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", str(v))
    return v


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def duckdb_over(data_dir: str, tables: list[str]):
    """A DuckDB connection with one view per table of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def same_multiset(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"rows {len(a)} vs {len(b)}; only left {only_a}; only right {only_b}"
