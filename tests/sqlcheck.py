"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("order_lines", "shoppers", "products", "payments", "shipments", "shopper_updates")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return ("0null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("1nan",)
        return ("2num", float(f"{value:.9g}"))
    if isinstance(value, bool):
        return ("3bool", value)
    if isinstance(value, int):
        return ("2num", float(f"{float(value):.9g}"))
    if hasattr(value, "isoformat"):
        return ("4time", pd.Timestamp(value).tz_localize(None).isoformat() if getattr(value, "tzinfo", None) else pd.Timestamp(value).isoformat())
    return ("5text", str(value))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == "2num" and b[0] == "2num":
        x, y = a[1], b[1]
        return abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))
    return False


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    """Same column names, same rows as a multiset (or in order), floats to 1e-6."""
    cols, want = rows_of_duck(con, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got), sorted(want)
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(_close(x, y) for x, y in zip(g, w)):
            raise AssertionError(f"row {i} differs:\n spark  {g}\n duckdb {w}")
