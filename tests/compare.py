"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_rows(sql: str, table_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float, int)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, table_dir: str, rel: float = 1e-9, abs_: float = 1e-6, ordered: bool = False):
    """The Spark frame and the SQL result hold the same rows (as multisets unless ordered)."""
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_cols, d_raw = duck_rows(sql, table_dir)
    assert len(d_cols) == len(s_cols), (d_cols, s_cols)
    d_rows = [tuple(_norm(v) for v in r) for r in d_raw]
    assert len(s_rows) == len(d_rows), f"row count spark={len(s_rows)} sql={len(d_rows)}"
    if not ordered:
        s_rows.sort(key=_sort_key)
        d_rows.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, b)), f"row {i}: spark={a} sql={b}"
