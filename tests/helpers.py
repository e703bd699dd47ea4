"""Comparison helpers: run DuckDB SQL over a data folder and compare rows with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def norm(v):
    """Normalise one value for comparison (UTC naive timestamps, floats, lists)."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return v
    return v


def _sort_key(row):
    return tuple((x is None, "nan" if isinstance(x, float) and math.isnan(x) else repr(x)) for x in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _round_for_key(row, digits: int = 6):
    out = []
    for x in row:
        if isinstance(x, float) and not math.isnan(x) and not math.isinf(x):
            out.append(round(x, digits))
        else:
            out.append(x)
    return tuple(out)


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def assert_same_rows(got: list[tuple], want: list[tuple], tol: float = 1e-9) -> None:
    """Order-free comparison with a relative float tolerance."""
    got = [tuple(norm(v) for v in r) for r in got]
    want = [tuple(norm(v) for v in r) for r in want]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    gs = sorted(got, key=lambda r: _sort_key(_round_for_key(r)))
    ws = sorted(want, key=lambda r: _sort_key(_round_for_key(r)))
    bad = [(g, w) for g, w in zip(gs, ws) if not _close(g, w, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_matches_sql(df, folder: str, sql: str, tol: float = 1e-9) -> None:
    cols, want = sql_rows(folder, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows(spark_rows(df), want, tol)
