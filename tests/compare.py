"""Row comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = [
    "scan_configs", "storage_containers", "listings", "file_samples", "data_discovery",
    "review_decisions", "storage_uris", "mail_deliveries", "documents",
]


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalised(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(r[c]) for c in columns) for _, r in df[columns].iterrows()]
    return sorted(rows, key=lambda t: tuple((x is None, repr(x)) for x in t))


def diff(spark_df, duck_df: pd.DataFrame) -> tuple[int, int, list]:
    """(spark rows, duckdb rows, first mismatching pairs) over the Spark columns."""
    cols = spark_df.columns
    a = normalised(spark_df.toPandas(), cols)
    b = normalised(duck_df, cols)
    bad = [(x, y) for x, y in zip(a, b) if x != y][:3]
    return len(a), len(b), bad
