"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "freightdesk" / "plans" / "sql"


def norm_value(v):
    """A value in a form both engines print alike (floats to 6 places)."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows):
    return [tuple(norm_value(v) for v in r) for r in rows]


def duck(folder: str, tables) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per table of ``folder``."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def oracle_rows(con, sql: str):
    return norm_rows(con.execute(sql).fetchall())


def spark_rows(df):
    return norm_rows(df.collect())


def diff(a, b, limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark={len(a)} oracle={len(b)} only_spark={only_a} only_oracle={only_b}"


def same_multiset(a, b) -> bool:
    return Counter(a) == Counter(b)


def read_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
