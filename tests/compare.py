"""Helpers to compare a Spark result with a DuckDB result row for row."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if a == b:
            return True
        tol = max(1e-6 * max(abs(a), abs(b)), 1e-9)
        if abs(a - b) <= tol:
            return True
        # values rounded to n places may differ by one unit in the last place
        # (half-way ties on binary doubles)
        for n in range(0, 7):
            if abs(round(a, n) - a) < 1e-9 and abs(round(b, n) - b) < 1e-9:
                return abs(a - b) <= 1.0001 * 10 ** -n
        return False
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 3) if isinstance(v, float) else str(v)) for v in row)


def assert_same(spark_df, duck_rel, allow_empty=False):
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    names = list(duck_rel.columns)
    assert names == columns, f"columns differ: {names} vs {columns}"
    want = rows_of([dict(zip(names, r)) for r in duck_rel.fetchall()], columns)
    if not allow_empty:
        assert want, "reference result is empty; the comparison would prove nothing"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
