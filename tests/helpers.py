"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "shipment_events", "landing_lines", "pizza_orders", "shapes",
    "pharmacy_sales", "pharmacy_products", "pharmacy_branches",
]


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, Decimal):
        return float(v)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0)
                 if not isinstance(v, float) else (False, "", round(v, 6)) for v in row)


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel_tol: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns (by name, in order), same row count and equal values, ignoring row order."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for a, e in zip(actual, expected):
        for c, x, y in zip(cols, a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, a, e)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=abs_tol), (c, a, e)
            else:
                assert x == y, (c, a, e)
