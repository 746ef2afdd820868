"""Helpers that compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


_EPOCH = dt.datetime(1970, 1, 1)


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(t):
    return tuple((x is None, repr(type(x)), repr(x)) for x in t)


def assert_same_rows(spark_df, expected, columns: list[str] | None = None, label: str = "") -> int:
    """``expected`` is ``(columns, rows)`` from :func:`duck`. Compares as multisets."""
    exp_cols, exp_rows = expected
    got_cols = spark_df.columns
    cols = columns or got_cols
    assert [c.lower() for c in exp_cols] == [c.lower() for c in cols] or columns, (label, got_cols, exp_cols)
    gi = [got_cols.index(c) for c in cols]
    ei = [[c.lower() for c in exp_cols].index(c.lower()) for c in cols]
    a = sorted((tuple(norm(r[i]) for i in gi) for r in spark_df.collect()), key=_key)
    b = sorted((tuple(norm(r[i]) for i in ei) for r in exp_rows), key=_key)
    if a != b:
        from collections import Counter
        ca, cb = Counter(a), Counter(b)
        only_a = list((ca - cb).elements())[:5]
        only_b = list((cb - ca).elements())[:5]
        raise AssertionError(f"{label}: rows differ: spark {len(a)} vs expected {len(b)}; "
                             f"only in spark {only_a}; only expected {only_b}")
    return len(a)
