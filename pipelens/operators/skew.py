"""Joins that stay balanced when one key holds a large share of the rows.

:func:`salted_join` is an equi-join in which every *hot* key (more than
``hot_rows`` rows on the left side) is split: its left rows are spread over
``salts`` sub-keys by a hash of the row, and its right rows are replicated
once per sub-key, so the work of that key is shared by ``salts`` tasks instead
of one. Cold keys join as usual. Each matching pair is produced exactly once.

The hot keys are found with an aggregate; there are at most
``rows / hot_rows`` of them, so broadcasting that list is bounded by the
data size divided by the threshold.

:func:`balanced_join` splits by the pairs a key makes, counted on both sides,
for joins whose output rather than input is what one task cannot hold.
:func:`fits_broadcast` is the size check that a broadcast has to pass, and
:func:`shuffled` keeps Spark from broadcasting what did not pass it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 100_000
SALTS = 64


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner", hot_rows: int = HOT_ROWS, salts: int = SALTS) -> DataFrame:
    """Equi-join of ``left`` and ``right`` on column ``key`` with hot keys split over ``salts`` tasks."""
    hot = (
        left.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > hot_rows)
        .select(key, F.lit(True).alias("_hot"))
    )
    hot = F.broadcast(hot)
    lcols = [c for c in left.columns]
    l = left.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*lcols), F.lit(salts))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    r = right.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return l.join(r, [key, "_salt"], how).drop("_salt")


# Largest table that is broadcast: rows, and bytes of its text columns. A broadcast passes through
# the driver, and a loop makes one every round, so the limits hold for tables that are small many times over.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 8 * 1024 * 1024

# Pairs of one key that one task may make, and the most keys that are split.
PAIRS_PER_TASK = 10_000_000
SPLIT_KEYS = 100_000


def fits_broadcast(df: DataFrame, rows: int = BROADCAST_ROWS, size: int = BROADCAST_BYTES) -> bool:
    """True when ``df`` is within both limits; counts its rows and the bytes of its text columns."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    total = sum(texts, F.lit(0).cast("long"))
    n, used = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(total), F.lit(0))).first()
    return n <= rows and used <= size


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that shuffles both sides, whatever size Spark expects it to have.

    Spark judges a written table by its compressed files, which hold repeated
    names in a fraction of their size, and would broadcast it every round.
    """
    return df.hint("merge")


def balanced_join(left: DataFrame, right: DataFrame, key: str, pairs: int = PAIRS_PER_TASK) -> DataFrame:
    """Inner equi-join on column ``key`` in which no task makes much more than ``pairs`` pairs of one key.

    The rows of a key that makes more are laid out as a grid: the left rows are
    cut into bands, the right rows too, and each cell joins one band with
    another. Each matching pair is made exactly once. Both inputs are read
    once to count their keys, so they should be written tables or cheap plans.
    The limit rises with the total, so at most ``SPLIT_KEYS`` keys exceed it
    and the broadcast list of them stays small. Without such a key this is a
    plain join.
    """
    sizes = (
        left.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("_l"))
        .join(right.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("_r")), key)
    )
    made = F.col("_l") * F.col("_r")
    total, most = sizes.agg(F.sum(made), F.max(made)).first()
    limit = max(float(pairs), (total or 0.0) / SPLIT_KEYS)
    if (most or 0.0) <= limit:
        return left.join(right, key)
    band = limit**0.5
    hot = F.broadcast(
        sizes.where(made > limit).select(
            key, F.ceil(F.col("_l") / band).cast("int").alias("_rows"), F.ceil(F.col("_r") / band).cast("int").alias("_cols")
        )
    )

    def cell(df, own, other):
        one = F.lit(1)
        return (
            df.join(hot, key, "left")
            .withColumn(own, F.pmod(F.xxhash64(*df.columns), F.coalesce(own, one)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.coalesce(other, one) - 1)))
        )

    return cell(left, "_rows", "_cols").join(cell(right, "_cols", "_rows"), [key, "_rows", "_cols"]).drop("_rows", "_cols")
