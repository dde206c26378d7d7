"""The previous row of a keyed, time-ordered sequence, without a per-key window.

A window partitioned by key puts every row of a key in one task, which fails
when one key holds a large share of the rows (a pipeline polled constantly).
Here rows are split into (key, time bucket) groups: the previous value inside a
bucket comes from a window over that bucket only, and the first row of a bucket
takes the last value of the nearest earlier bucket of the same key. Those
per-bucket last values are found by a ``max_by`` aggregate (combined map-side)
and form a small table with one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    time_col: str,
    bucket: str = "1 hour",
    out: str = "previous",
) -> DataFrame:
    """Add column ``out``: ``value`` of the preceding row of the same ``key`` in ``order``; NULL for the first."""
    b = F.date_trunc(_unit(bucket), F.col(time_col))
    d = df.withColumn("_bucket", b)
    order_struct = F.struct(*order)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    d = d.withColumn("_prev", F.lag(value).over(in_bucket)).withColumn("_rn", F.row_number().over(in_bucket))
    last = d.groupBy(key, "_bucket").agg(F.max_by(F.col(value), order_struct).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    carry = last.select(key, "_bucket", F.lag("_last").over(by_bucket).alias("_carry"))
    d = d.join(carry, [key, "_bucket"], "left")
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    return d.withColumn(out, prev).drop("_bucket", "_prev", "_rn", "_carry")


def _unit(bucket: str) -> str:
    return {"1 hour": "hour", "1 day": "day", "1 minute": "minute"}[bucket]
