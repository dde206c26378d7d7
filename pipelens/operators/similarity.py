"""Exact set-similarity self-join (Jaccard) with prefix filtering.

For a threshold ``t``, two sets with ``J >= t`` must share an element among
the first ``|S| - ceil(t |S|) + 1`` elements of each set when every set is
sorted by one global order (Chaudhuri, Ganti, Kaushik, "A Primitive Operator
for Similarity Joins in Data Cleaning", ICDE 2006). Ordering elements from
rarest to most frequent keeps hub elements (a calendar table read by a quarter
of all jobs) out of almost every prefix, so candidate pairs are generated from
rare elements only. Candidates also pass the size filter
``t |a| <= |b| <= |a| / t`` and are then verified exactly by counting the
shared elements. Nothing is capped or sampled: the result is exact. An element
that is still in very many prefixes is split over several tasks by a balanced
join, which reads the prefixes twice; they are written first.

The threshold is a fraction ``num/den`` so that every test is integer
arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipelens.operators.skew import balanced_join
from pipelens.storage import Scratch


def jaccard_pairs(sets: DataFrame, key: str, element: str, num: int = 4, den: int = 5, min_size: int = 1) -> DataFrame:
    """``(key_a, key_b, jaccard)`` for every pair with ``key_a < key_b`` and Jaccard >= ``num/den``.

    ``sets`` has one row per distinct ``(key, element)``.
    """
    s = sets.select(F.col(key).alias("k"), F.col(element).alias("x")).distinct()
    sizes = s.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_size)
    s = s.join(sizes, "k")
    freq = s.groupBy("x").agg(F.count(F.lit(1)).alias("f"))
    ranked = s.join(freq, "x").withColumn(
        "r", F.row_number().over(Window.partitionBy("k").orderBy("f", "x"))
    )
    # prefix length |S| - ceil(t|S|) + 1 with t = num/den
    need = F.floor((F.col("n") * num + (den - 1)) / den)
    prefix = ranked.where(F.col("r") <= F.col("n") - need + 1).select("k", "x", "n")
    prefix = Scratch(sets.sparkSession, "similarity").table(prefix, "prefixes")
    a = prefix.select(F.col("k").alias("ka"), "x", F.col("n").alias("na"))
    b = prefix.select(F.col("k").alias("kb"), "x", F.col("n").alias("nb"))
    cand = (
        balanced_join(a, b, "x")
        .where(
            (F.col("ka") < F.col("kb"))
            & (F.col("nb") * den >= F.col("na") * num)
            & (F.col("na") * den >= F.col("nb") * num)
        )
        .select("ka", "kb", "na", "nb")
        .distinct()
    )
    ea = s.select(F.col("k").alias("ka"), "x")
    eb = s.select(F.col("k").alias("kb"), "x")
    shared = (
        cand.join(ea, "ka")
        .join(eb, ["kb", "x"])
        .groupBy("ka", "kb", "na", "nb")
        .agg(F.count(F.lit(1)).alias("i"))
    )
    union = F.col("na") + F.col("nb") - F.col("i")
    return shared.where(F.col("i") * den >= union * num).select(
        F.col("ka").alias(f"{key}_a"), F.col("kb").alias(f"{key}_b"), (F.col("i") / union).cast("double").alias("jaccard")
    )
