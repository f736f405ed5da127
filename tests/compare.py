"""Compare a Spark result with a DuckDB statement over the same raw tables, as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duckdb_tables(data_dir: str, names) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    def key(r):
        return tuple((0, "") if v is None else (1, f"{v:.4f}" if isinstance(v, float) else str(v)) for v in r)

    a = spark_rows if ordered else sorted(spark_rows, key=key)
    b = duck_rows if ordered else sorted(duck_rows, key=key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"widths differ: {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                assert math.isclose(u, w, rel_tol=1e-9, abs_tol=1e-6), f"{x} != {y}"
            else:
                assert u == w, f"{x} != {y}"
