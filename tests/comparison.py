"""Helpers to compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb
import pandas as pd

TABLES = ("compound_rows", "landed_objects", "load_log")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def run_sql(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    """A DuckDB result as pandas, dates kept as dates."""
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, date) and not isinstance(v, datetime):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if _is_missing(x) else x, digits) for x in rec))
    return out


def _is_missing(x) -> bool:
    if x is None or isinstance(x, str):
        return x is None
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def diff(got: pd.DataFrame, exp: pd.DataFrame, digits: int = 9) -> str | None:
    """None when both hold the same rows (any order, floats to ``digits`` decimals); else a message."""
    if list(got.columns) != list(exp.columns):
        return f"columns differ: {list(got.columns)} vs {list(exp.columns)}"
    a = sorted(rows_of(got, digits), key=_key)
    b = sorted(rows_of(exp, digits), key=_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[0][0]} vs {bad[0][1]}"
    return None
