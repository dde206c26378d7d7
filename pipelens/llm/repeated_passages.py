"""Removal of passages that occur earlier in the corpus, located by Aho-Corasick automata.

A window is 20 consecutive words of one document. A word goes when it lies in
a window whose word sequence also starts earlier: in a document with a smaller
id, or earlier in the same document. Windows are judged on the input.

1. Every window has an anchor: the 8 words in it with the smallest hash. Equal
   windows have equal anchors, so only windows whose anchor recurs can recur.
   Anchors are counted over all documents; about one word in seven starts one.
2. Neighbouring windows with the same recurring anchor form one fragment of at
   most 32 words. Equal fragments are aggregated to their first place. Windows
   of an anchor with very many places are fragments of their own, dealt by
   their own hash, so a common line does not fill one shard.
3. Fragments are dealt to shards of bounded size by anchor. In each shard the
   windows that recur are confirmed on their words and compiled into an
   automaton; all fragments of the shard are streamed through it, which gives
   the earliest place of every recurring window.
4. The findings go back to the documents that hold the fragments.

Defined results: a null text has no words; a text shorter than a window is
unchanged; rows with equal id and text are one document (they are treated
alike, and neither precedes the other); a null id comes after all others.
"""

from __future__ import annotations

from collections import Counter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from pipelens.llm.words import SPACE, Words, mix, text_slices
from pipelens.operators.skew import salted_join
from pipelens.storage import Scratch

WINDOW, ANCHOR = 20, 8
#: Places from which an anchor's windows are dealt one by one.
COMMON_ANCHOR = 20_000
#: Fragments in a shard, on average.
SHARD_ROWS = 20_000


def window_anchors(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, first word of the anchor and the anchor's hash, for every window."""
    n = len(w.hash) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = np.zeros(len(w.hash) - ANCHOR + 1, np.uint64)
    for k in range(ANCHOR):
        value = mix(value + w.hash[k : k + len(value)])
    low, at = value, np.arange(len(value))

    def join(step: int) -> None:
        nonlocal low, at
        right = low[step:] < low[:-step]
        low, at = np.where(right, low[step:], low[:-step]), np.where(right, at[step:], at[:-step])

    for step in (1, 2, 4, WINDOW - ANCHOR + 1 - 8):
        join(step)
    start = np.flatnonzero(w.row[:n] == w.row[WINDOW - 1 :])
    return start, at[start], value[at[start]]


def _long_lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    bounds = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.astype(np.uint64).view(np.int64)))


@F.arrow_udf(ArrayType(LongType()))
def anchors(text: pa.Array) -> pa.Array:
    """The anchor of every group of neighbouring windows that share one."""
    parts = []
    for part in text_slices(text):
        w = Words(part)
        _, at, value = window_anchors(w)
        new = np.append(True, at[1:] != at[:-1])[: len(at)]
        parts.append(_long_lists(value[new], w.row[at[new]], len(part)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


_FRAGMENT = StructType([
    StructField("shard_key", LongType()), StructField("key", LongType()), StructField("at", IntegerType()), StructField("words", StringType()),
])


@F.arrow_udf(ArrayType(_FRAGMENT))
def fragments(text: pa.Array, recurring: pa.Array, common: pa.Array) -> pa.Array:
    """The fragments of each text under its ``recurring`` anchors; those of ``common`` anchors are single windows."""
    parts, done = [], 0
    for part in text_slices(text):
        w = Words(part)
        start, at, value = window_anchors(w)
        row = w.row[start] if len(start) else start
        known = []
        for lists in (recurring, common):
            lists = lists.slice(done, len(part))
            owner = np.repeat(np.arange(len(part)), np.asarray(pc.fill_null(pc.list_value_length(lists), 0)))
            keys = np.asarray(lists.flatten(), np.int64).view(np.uint64)
            known.append(np.isin(mix(value + owner_hash(row)), mix(keys + owner_hash(owner))))
        done += len(part)
        use, alone = known
        start, at, value, row, alone = (x[use] for x in (start, at, value, row, alone))
        new = np.append(True, (at[1:] != at[:-1]) | alone[1:])[: len(at)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at))[: len(first)] - 1
        begin, end = start[first], start[last] + WINDOW

        total = np.zeros(len(first), np.uint64)
        for k in range(2 * WINDOW - ANCHOR):
            inside = begin + k < end
            total[inside] = mix(total[inside] + w.hash[begin[inside] + k] + np.uint64(k))
        keep = ~SPACE[w.data]
        gap = w.end[w.end < len(keep)]
        data = np.where(keep, w.data, ord(" ")).astype(np.uint8)
        keep[gap] = True
        place = np.concatenate([[0], np.cumsum(keep)])
        data = data[keep].tobytes()
        words = [data[i:j] for i, j in zip(place[w.start[begin]].tolist(), place[w.end[end - 1]].tolist(), strict=True)]
        shard = np.where(alone[first], total, value[first])
        bounds = np.searchsorted(row[first], np.arange(len(part) + 1)).astype(np.int32)
        fields = [
            pa.array(shard.view(np.int64)), pa.array(total.view(np.int64)), pa.array((begin - w.first[row[first]]).astype(np.int32)),
            pa.array(words, pa.binary()).cast(pa.string()),
        ]
        parts.append(pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, names=_FRAGMENT.names)))
    kind = pa.list_(pa.struct([("shard_key", pa.int64()), ("key", pa.int64()), ("at", pa.int32()), ("words", pa.string())]))
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def owner_hash(row: np.ndarray) -> np.ndarray:
    return mix(row.astype(np.uint64) + np.uint64(1))


class _Letters(dict):
    """A character for each word, so that an automaton over characters works on words."""

    def __missing__(self, word: str) -> str:
        n = len(self)
        self[word] = letter = chr(n + 0x800 * (n >= 0xD800))  # surrogates are left out
        return letter


def locate(shard: pa.Table) -> pa.Table:
    """Which windows of each fragment of a shard start earlier elsewhere.

    Bit ``k`` of ``always`` says that the window at word ``k`` has an earlier
    start in every occurrence of the fragment, bit ``k`` of ``later`` that it
    has one in every occurrence but the fragment's first.
    """
    letters = _Letters()
    spelled = ["".join(map(letters.__getitem__, text.split(" "))) for text in shard["words"].to_pylist()]
    count = shard["n"].to_pylist()
    seen: Counter[str] = Counter()
    for text in spelled:
        seen.update([text[k : k + WINDOW] for k in range(len(text) - WINDOW + 1)])
    shared = [window for window, n in seen.items() if n > 1]
    # A window of one fragment only starts first where the fragment does.
    always = [0] * len(spelled)
    later = [(1 << len(text) - WINDOW + 1) - 1 if n > 1 else 0 for text, n in zip(spelled, count, strict=True)]
    if shared:
        automaton = ahocorasick.Automaton()
        for k, window in enumerate(shared):
            automaton.add_word(window, k)
        automaton.make_automaton()
        first = [int(x) for x in shard["first"].to_pylist()]
        earliest = [None] * len(shared)
        hits = []
        for i, text in enumerate(spelled):
            for end, window in automaton.iter(text):
                start = first[i] + end
                hits.append((i, end, window))
                if earliest[window] is None or start < earliest[window]:
                    earliest[window] = start
        for i, end, window in hits:
            if earliest[window] < first[i] + end:
                bit = 1 << (end - WINDOW + 1)
                always[i] |= bit
                later[i] &= ~bit
    table = pa.table({"shard_key": shard["shard_key"], "key": shard["key"], "first": shard["first"]})
    table = table.append_column("always", pa.array(always, pa.int32())).append_column("later", pa.array(later, pa.int32()))
    return table.filter(pa.array([a | b > 0 for a, b in zip(always, later, strict=True)], pa.bool_()))


_CUT = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())])


@F.arrow_udf(_CUT)
def without_windows(text: pa.Array, starts: pa.Array) -> pa.Array:
    """Word counts and the words that stay, one space between them, when the windows at ``starts`` go."""
    parts, done = [], 0
    for part in text_slices(text):
        w = Words(part)
        lists = starts.slice(done, len(part))
        done += len(part)
        row = np.repeat(np.arange(len(part)), np.asarray(pc.fill_null(pc.list_value_length(lists), 0)))
        at = w.first[row] + np.asarray(lists.flatten(), np.int64)
        depth = np.zeros(len(w.hash) + 1, np.int64)
        np.add.at(depth, at, 1)
        np.add.at(depth, at + WINDOW, -1)
        gone = np.cumsum(depth[:-1]) > 0
        data = w.data.tobytes()
        begin, end = w.start.tolist(), w.end.tolist()
        stay = np.flatnonzero(~gone)
        bounds = np.searchsorted(stay, w.first).tolist()
        stay = stay.tolist()
        kept = [b" ".join([data[begin[i] : end[i]] for i in stay[a:b]]) for a, b in zip(bounds, bounds[1:])]
        n = w.count.astype(np.int64)
        parts.append(pa.StructArray.from_arrays(
            [pa.array(n), pa.array(n - np.diff(np.array(bounds))), pa.array(kept, pa.binary()).cast(pa.string())], names=_CUT.names
        ))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_words, n_removed, kept_text)`` for every row of ``docs``, whose id column holds integers."""
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    slim = slim.withColumn("print", F.xxhash64("text"))
    held = slim.select("id", "print", F.explode(anchors("text")).alias("anchor"))
    held = scratch.table(held, "anchors")
    recurring = held.groupBy("anchor").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    common = F.when(F.col("places") > COMMON_ANCHOR, F.col("anchor"))
    marks = salted_join(held, recurring, "anchor").groupBy("id", "print").agg(
        F.collect_set("anchor").alias("recurring"), F.collect_set(common).alias("common")
    )
    marks = marks.withColumnRenamed("id", "_id").withColumnRenamed("print", "_print")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print"))
    found = slim.join(marks, same).select("id", "print", F.explode(fragments("text", "recurring", "common")).alias("f"))
    document = F.coalesce(F.col("id").cast("decimal(20,0)"), F.lit(str(2**63)).cast("decimal(20,0)"))
    place = (document * F.lit(str(2**32)).cast("decimal(10,0)") + F.col("at")).cast("decimal(38,0)")
    found = scratch.table(found.select("id", "print", "f.*").withColumn("place", place), "fragments")

    several = F.when(F.min("place") < F.max("place"), 2).otherwise(1)
    distinct = found.groupBy("shard_key", "key", "words").agg(F.min("place").alias("first"), several.alias("n"))
    distinct = scratch.table(distinct, "distinct")
    shards = max(1, distinct.count() // SHARD_ROWS)
    located = distinct.groupBy(F.pmod("shard_key", F.lit(shards))).applyInArrow(
        locate, "shard_key long, key long, first decimal(38,0), always int, later int"
    )
    located = scratch.table(located, "located")
    hits = found.select("id", "print", "at", "place", "shard_key", "key").join(located, ["shard_key", "key"])
    bits = F.col("always").bitwiseOR(F.when(F.col("place") > F.col("first"), F.col("later")).otherwise(0))
    offsets = F.expr(f"filter(sequence(0, {WINDOW - ANCHOR}), k -> (bits >> k) & 1 = 1)")
    starts = hits.withColumn("bits", bits).where("bits != 0").groupBy("id", "print").agg(
        F.flatten(F.collect_set(F.transform(offsets, lambda k: F.col("at") + k))).alias("starts")
    )
    starts = starts.withColumnRenamed("id", "_id").withColumnRenamed("print", "_print")
    cut = slim.join(starts, same, "left").select("id", without_windows("text", "starts").alias("cut"))
    return cut.select("id", "cut.*")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many of them repeat an earlier passage, and a digest of the rest."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
