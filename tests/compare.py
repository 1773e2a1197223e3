"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ["station_docs", "dump_lines", "feed_polls", "station_directory"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return pd.DataFrame(out, columns=cols)


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def assert_same_rows(spark_df, pdf: pd.DataFrame) -> None:
    assert list(spark_df.columns) == list(pdf.columns), (spark_df.columns, list(pdf.columns))
    a = sorted(spark_rows(spark_df), key=_key)
    b = sorted(duck_rows(pdf), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
