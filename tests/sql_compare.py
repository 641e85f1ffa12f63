"""Running a DuckDB statement over the Parquet input tables and comparing multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("song_catalog", "listen_events", "event_csv_rows", "daily_prices")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, repr(round(v, 9)))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, v.isoformat())
    if hasattr(v, "item"):
        v = v.item()
    return (1, str(v))


def differences(spark_df, con, sql, limit=5):
    got = Counter(tuple(_norm(x) for x in r) for r in spark_df.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    return list((got - want).elements())[:limit], list((want - got).elements())[:limit], sum(got.values())
