"""Comparison helpers: multisets of rows, with floats and decimals normalised."""

from __future__ import annotations

import decimal
import glob
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def tuples(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def duckdb_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
