"""Shared helpers: DuckDB over the test tables, and order-insensitive comparison."""

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["flights", "airports", "aircraft", "airlines", "archived_lines"]


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 1e15:
            return int(v)
        return round(v, 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = pd.Timestamp(v)
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows_of(pdf):
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql_pdf):
    got = spark_df.toPandas()
    assert list(got.columns) == list(sql_pdf.columns)
    a, b = rows_of(got), rows_of(sql_pdf)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
