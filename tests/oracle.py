"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["glass_history", "defect_points", "history_upload", "dpu_rollup", "equipment", "drill_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    """A comparable plain value: numbers as floats, dates as midnight datetimes, missing as None."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and hasattr(v, "ndim") and v.ndim > 0):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        v = float(v)
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(t):
    return tuple((0, "") if v is None else (1, str(v)) for v in t)


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, columns: list[str] | None = None,
            rel_tol: float = 1e-6) -> list[str]:
    """Problems found when comparing two results as multisets of rows."""
    columns = columns or list(spark_pdf.columns)
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        problems.append(f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}")
        return problems
    a = sorted(rows_of(spark_pdf, columns), key=_key)
    b = sorted(rows_of(duck_pdf, columns), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    for x, y in zip(a, b):
        if not _same(x, y, rel_tol):
            problems.append(f"row differs:\n  spark  {x}\n  duckdb {y}")
            if len(problems) > 5:
                break
    return problems


def _same(x, y, rel_tol):
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, (float, int)):
            if not math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-6):
                return False
        elif u != v:
            return False
    return True
