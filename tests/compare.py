"""Comparing DataFrames with reference SQL results as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("cell_rows", "layer_cells", "layer_meta", "tile_requests", "viewports", "raster_headers", "raster_blocks")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, bool):
        return ("3bool", v)
    if isinstance(v, int):
        return ("2num", v)
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return ("4ts", ts.value)
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
        return ("4ts", ts.value)
    if isinstance(v, dict):
        return ("5map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return ("6seq", tuple(_norm(x) for x in seq))
    return ("7str", str(v))


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        x, y = a[1], b[1]
        if isinstance(x, int) and isinstance(y, int):
            return x == y  # ids differ in their last digits, so whole numbers are compared exactly
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y), 1e-300)
    if a[0] in ("5map", "6seq"):
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _key(row):
    return tuple((c[0], round(c[1], 6) if c[0] == "2num" else c[1]) if c[0] == "2num" else c for c in row)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted(got, key=lambda r: repr(_key(r)))
    w = sorted(want, key=lambda r: repr(_key(r)))
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"first difference: {a} vs {b}"
    return True, ""
