"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir: str):
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, duck_rows, limit=5):
    """Empty string when both bags are equal, else a short description of the difference."""
    a, b = collections.Counter(spark_rows), collections.Counter(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {len(spark_rows)} rows, sql {len(duck_rows)} rows; only spark: {only_a}; only sql: {only_b}"
