"""Compare a Spark job's rows with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("province", "city", "wash_customer", "vehicle_brand", "vehicle_type", "vehicle", "store",
          "service_plan", "payment_method", "payment", "subscription", "visit", "visit_delivery", "store_bay")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, tables_dir: str, sql: str, ordered: bool = False):
    """Return a list of problems (empty when the rows agree)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duck_rows(tables_dir, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
    a, b = normalised(s_rows), normalised(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        problems.append(f"rows differ ({len(s_rows)} vs {len(d_rows)}): spark-only {only_s} duckdb-only {only_d}")
    elif ordered:
        s_seq = [tuple(_norm(v) for v in r) for r in s_rows]
        d_seq = [tuple(_norm(v) for v in r) for r in d_rows]
        if s_seq != d_seq:
            problems.append("order differs")
    return problems
