"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["users", "activities", "trackpoints", "trajectory_files", "label_files", "id_lists"]


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), places)
    return v


def normalise(rows, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, table_dir: str, places: int = 6, ordered: bool = False):
    got = spark_rows(df)
    want = duck(table_dir).execute(sql).fetchall()
    if ordered:
        g = [tuple(_norm(v, places) for v in r) for r in got]
        w = [tuple(_norm(v, places) for v in r) for r in want]
    else:
        g, w = normalise(got, places), normalise(want, places)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}\nspark={g[:5]}\nduck={w[:5]}"
    for a, b in zip(g, w):
        assert _close(a, b, places), f"row mismatch\nspark={a}\nduck ={b}"


def _close(a, b, places):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)):
            if abs(x - y) > max(10 ** -places, 1e-9 * abs(y)) * 2:
                return False
        elif x != y:
            return False
    return True
