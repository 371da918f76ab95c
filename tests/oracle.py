"""Runs reference SQL in DuckDB over a folder of Parquet tables and compares
its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else float(f"{v:.10g}"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same(spark_df, sql: str, data_dir: str, ordered: bool = False) -> int:
    """Same columns and the same rows (as a multiset unless ``ordered``)."""
    cols, expected = duck_rows(sql, data_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    missing = [r for r in want if r not in set(got)]
    extra = [r for r in got if r not in set(want)]
    assert got == want, (len(got), len(want), missing[:3], extra[:3])
    return len(got)
