"""Comparing a Spark result with a DuckDB reference as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

SOURCE_TABLES = (
    "value_history", "region_catalog", "indicator_catalog", "zip_crosswalk", "cbsa_counties", "county_codes",
    "ruca_codes", "metro_map", "acs_vacancy", "acs_tenure", "price_index", "state_divisions",
)


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row: tuple) -> tuple:
    out = []
    for x in row:
        if isinstance(x, float):
            x = float(f"{x:.6g}")
        out.append((x is None, str(type(x)), x if x is not None else 0))
    return tuple(out)


def rows_of(records, columns) -> list:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_sort_key)


def spark_rows(df, columns) -> list:
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql: str, columns) -> list:
    rel = con.sql(sql)
    names = rel.columns
    return rows_of([dict(zip(names, r)) for r in rel.fetchall()], columns)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(a: list, b: list, rel: float = 1e-9) -> bool:
    """Equal as multisets, doubles within a relative tolerance."""
    return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))


def diff(a: list, b: list, limit: int = 5) -> str:
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(x, y, 1e-9)][:limit]
    return f"spark={len(a)} ref={len(b)}\nfirst differing pairs (spark, ref): {mismatches}"
