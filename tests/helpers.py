"""Builders for small hand-made tables used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from pipelens import schemas


def ref(name, **extra):
    """A dataset reference as the catalog export writes it."""
    return json.dumps({"qualifiedName": name, "guid": "g", "type": "hive_table", **extra})


def write_table(spark, folder, name, rows):
    """Write ``rows`` (tuples in schema order) as ``folder/<name>.parquet``."""
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("overwrite").parquet(
        str(folder / f"{name}.parquet")
    )


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def metadata_rows(specs, start=dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)):
    """Metadata rows from ``(outputs, inputs)`` pairs of names (None keeps a NULL array)."""
    rows = []
    for i, (outs, ins) in enumerate(specs):
        o = None if outs is None else [ref(n) if not n.startswith("<") else n[1:] for n in outs]
        n = None if ins is None else [ref(x) if not x.startswith("<") else x[1:] for x in ins]
        rows.append((i, f"job{i}", n, o, None, start))
    return rows


def edges_frame(spark, pairs):
    return spark.createDataFrame(pairs, schemas.EDGES)


def bag(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())
