"""Shared test helpers: DuckDB over a folder of tables, and order-free row comparison."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(f"{root}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def _norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    if isinstance(v, list):
        return tuple(_norm_value(x) for x in v)
    return v


def norm(rows) -> list[tuple]:
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=repr)


def rows_of(df) -> list:
    """Collected rows (Row objects are tuples, with field access)."""
    return df.collect()


def assert_same_rows(got, expected):
    g, e = norm(got), norm(expected)
    if g != e:
        only_g = [r for r in g if r not in set(e)][:5]
        only_e = [r for r in e if r not in set(g)][:5]
        raise AssertionError(f"{len(g)} vs {len(e)} rows; only ours {only_g}; only expected {only_e}")
