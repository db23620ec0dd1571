"""Shared test helpers: table-set locations and engine-independent result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

# Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets.
DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = [
    "raw_statement_rows",
    "landed_statements",
    "stored_facts",
    "quarterly_facts",
    "company_list",
    "sector_map",
    "ticker_aliases",
    "core_metric_map",
    "audit_terms",
]


def data(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every statement table of ``base_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
