"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its distinct word shingles. SuperMinHash (Ertl, "A New
Minwise Hashing Algorithm for Jaccard Similarity Estimation", 2017) gives each
element one random permutation of the signature's places; an element's rank
makes its values grow, so a text stops being processed as soon as no element
can lower its signature, and the estimate has a smaller variance than with
independent hash functions.

1. Texts with equal sets form one class, named by a 128-bit digest. Copies cost
   one narrow row each from here on.
2. Three signature places make a band; classes that share a band meet in a
   bucket. At a similarity of 0.8 the 21 bands miss a pair with a probability
   of 3e-7.
3. In each bucket, a few leaders (classes with the most company over all their
   buckets) are compared with the others; then every pair of the bucket that is
   not yet in one component is compared. Pairs inside a component need no
   comparison, so a group of near copies costs far less than all its pairs.
4. A pair is given up early if its parity bitmaps show too many differences. A
   bitmap holds the parity of the number of shingles in each of 512 cells, so
   two bitmaps differ in at most as many bits as the sets differ in shingles,
   and no link is lost (the idea of Mitzenmacher et al., "Efficient Estimation
   for High Similarities using Odd Sketches", 2014, used as a bound).
5. A comparison counts the shingles that both full sets hold.
6. Links are merged into components by alternating star contraction, the
   distributed form of union-find.

Defined results: a null or empty text has no shingles and is linked with
nothing; a text with fewer words than a shingle is one shingle; rows that
repeat a text belong to one component; a null id takes part but never names a
component unless no row of it has an id.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from pipelens.llm.words import Words, mix, repeated, text_slices, within_rows
from pipelens.operators.graph import connected_components
from pipelens.operators.latest import rows_at, with_place
from pipelens.operators.skew import salted_join
from pipelens.storage import Scratch, is_empty

BANDS, BAND_ROWS = 21, 3
PLACES = BANDS * BAND_ROWS
#: 64-bit words of a parity bitmap.
PARITY_WORDS = 8
#: Members of a bucket above which its comparisons are split over tasks.
LARGE_BUCKET = 10_000
#: Leaders per bucket in each round before the exhaustive one.
LEADERS = (1, 8)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, in row order; A-Z and a-z are equal."""
    w = Words(column, fold_case=True)
    start, value = w.windows(size)
    row = w.row[start]
    for r in np.flatnonzero((w.count > 0) & (w.count < size)):
        part = w.hash[w.first[r] : w.first[r + 1]]
        placed = mix(part + np.arange(1, len(part) + 1, dtype=np.uint64))
        value = np.append(value, np.bitwise_xor.reduce(placed))
        row = np.append(row, r)
    first = ~repeated(within_rows(value, row))
    row, value = row[first], value[first]
    order = np.argsort(row, kind="stable")
    return row[order], value[order]


def superminhash(row: np.ndarray, value: np.ndarray, rows: int, places: int = PLACES) -> np.ndarray:
    """Signatures (``rows`` x ``places``) of the sets given as (row, element hash) pairs.

    Two sets agree in a place with the probability of their Jaccard similarity.
    """
    signature = np.full(rows * places, np.iinfo(np.uint64).max, np.uint64)
    order = None
    for rank in range(places):
        random = mix(value + np.uint64(0xD1B54A32D192ED03 * (rank + 1) % 2**64))
        swap = rank + (((random & np.uint64(0xFFFFFFFF)) * np.uint64(places - rank)) >> np.uint64(32)).astype(np.int64)
        if rank == 0:
            place = swap
        else:
            each = np.arange(len(value))
            place = order[each, swap].astype(np.int64)
            order[each, swap] = order[:, rank]
        np.minimum.at(signature, row * places + place, (np.uint64(rank) << np.uint64(48)) | (random >> np.uint64(16)))
        if rank + 1 == places:
            break
        open_rows = signature.reshape(rows, places).max(axis=1) >= np.uint64(rank + 1) << np.uint64(48)
        go_on = open_rows[row]
        if not go_on.any():
            break
        if rank == 0:
            swap = swap[go_on]
            order = np.tile(np.arange(places, dtype=np.uint16), (len(swap), 1))
            order[np.arange(len(swap)), swap] = 0
        else:
            order = order[go_on]
        row, value = row[go_on], value[go_on]
    return signature.reshape(rows, places)


def _digests(row: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    out = np.zeros((rows, 2), np.uint64)
    bounds = np.searchsorted(row, np.arange(rows + 1))
    for k, x in enumerate((mix(value), mix(value ^ np.uint64(0xA5A5A5A5A5A5A5A5)))):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])
        out[:, k] = total[bounds[1:]] - total[bounds[:-1]]
    return out


def parities(row: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """Parity bitmaps (``rows`` x ``PARITY_WORDS``) of the sets given as (row, element hash) pairs."""
    cells = 64 * PARITY_WORDS
    cell = (value % np.uint64(cells)).astype(np.int64)
    odd = np.bincount(row * cells + cell, minlength=rows * cells).astype(np.uint8) & 1
    return np.packbits(odd).view(np.uint64).reshape(rows, PARITY_WORDS)


def _binary(digests: np.ndarray, missing: np.ndarray) -> pa.Array:
    offsets = np.arange(len(digests) + 1, dtype=np.int32) * 16
    plain = pa.Array.from_buffers(
        pa.binary(), len(digests), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(digests).tobytes())]
    )
    return pc.if_else(pa.array(missing), pa.scalar(None, pa.binary()), plain)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _joined(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


_SKETCH = StructType([
    StructField("n_shingles", LongType()), StructField("set_id", BinaryType()), StructField("bands", ArrayType(LongType())),
])
_SET = StructType([
    StructField("set_id", BinaryType()), StructField("shingles", ArrayType(LongType())), StructField("parity", ArrayType(LongType())),
])


def sketch(size: int):
    """Column function: a text's number of shingles, set digest and band keys."""

    @F.arrow_udf(_SKETCH)
    def sketches(text: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(text):
            row, value = shingle_sets(part, size)
            n = np.bincount(row, minlength=len(part))
            sig = superminhash(row, value, len(part)).reshape(len(part), BANDS, BAND_ROWS)
            band = np.zeros((len(part), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_ROWS):
                band = mix(band + sig[:, :, k])
            full = n > 0
            bounds = np.concatenate([[0], np.cumsum(full * BANDS)])
            parts.append(pa.StructArray.from_arrays(
                [pa.array(n.astype(np.int64)), _binary(_digests(row, value, len(part)), ~full), _lists(band[full].reshape(-1), bounds)],
                names=_SKETCH.names,
            ))
        return _joined(parts, pa.struct([("n_shingles", pa.int64()), ("set_id", pa.binary()), ("bands", pa.list_(pa.int64()))]))

    return sketches


def set_digest(size: int):
    """Column function: the digest of a text's set of shingles; null without words."""

    @F.arrow_udf(BinaryType())
    def digests(text: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(text):
            row, value = shingle_sets(part, size)
            parts.append(_binary(_digests(row, value, len(part)), np.bincount(row, minlength=len(part)) == 0))
        return _joined(parts, pa.binary())

    return digests


def full_set(size: int):
    """Column function: a text's set digest, all its shingle hashes and their parity bitmap."""

    @F.arrow_udf(_SET)
    def sets(text: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(text):
            row, value = shingle_sets(part, size)
            bounds = np.searchsorted(row, np.arange(len(part) + 1))
            parity = _lists(parities(row, value, len(part)).reshape(-1), np.arange(len(part) + 1) * PARITY_WORDS)
            parts.append(pa.StructArray.from_arrays(
                [_binary(_digests(row, value, len(part)), np.diff(bounds) == 0), _lists(value, bounds), parity], names=_SET.names
            ))
        numbers = pa.list_(pa.int64())
        return _joined(parts, pa.struct([("set_id", pa.binary()), ("shingles", numbers), ("parity", numbers)]))

    return sets


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` whose full sets reach the similarity."""
    side = lambda n: sets.select(F.col("set_id").alias(n), F.col("shingles").alias(f"s{n}"))
    both = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - both
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= percent * union).select("a", "b")


def _components(members: DataFrame, links: DataFrame | None, scratch: Scratch) -> DataFrame:
    """``members`` (band, set_id, weight, n, parity) with the component of each class so far."""
    if links is None:
        return members.withColumn("component", F.col("set_id"))
    found = connected_components(links, "a", "b").select(F.col("vertex").alias("set_id"), "component_id")
    joined = members.join(found, "set_id", "left").withColumn("component", F.coalesce("component_id", "set_id"))
    return scratch.table(joined.drop("component_id"), "components")


def _candidates(members: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of a row of ``members`` and one of ``others`` in one bucket, in different components.

    Pairs that cannot reach the similarity by their sizes or parity bitmaps are left out.
    """
    right = others.select(
        "band", F.col("set_id").alias("other"), F.col("n").alias("n2"), F.col("component").alias("c2"), F.col("parity").alias("p2")
    )
    differ = reduce(add, (F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("p2")[k])) for k in range(PARITY_WORDS)))
    close = (
        (F.col("component") != F.col("c2"))
        & (100 * F.least("n", "n2") >= percent * F.greatest("n", "n2"))
        & (100 * (F.col("n") + F.col("n2") - differ) >= percent * (F.col("n") + F.col("n2") + differ))
    )
    pairs = salted_join(members, right, "band", hot_rows=LARGE_BUCKET).where(close)
    return pairs.select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()


def components(docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, set_id, part, component_id)`` per row of ``docs``.

    ``size`` is the number of words in a shingle; documents are linked when
    their sets' Jaccard similarity is at least ``percent`` / 100. ``part`` names
    the component by a digest, ``component_id`` by its smallest document id.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    slim = docs.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("text"))
    texts = with_place(slim)
    if texts is None:
        texts = with_place(scratch.table(slim, "texts"))
    own = ["id", "_file", "_row"]
    rows = scratch.table(texts.select(*own, sketch(size)("text").alias("s")).select(*own, "s.*"), "sketches")
    classes = scratch.table(
        rows.where("set_id is not null").groupBy("set_id").agg(
            F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
            F.min(F.struct("_file", "_row")).alias("place"),
        ),
        "classes",
    )
    banded = classes.select("set_id", "id", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = scratch.table(salted_join(banded, shared, "band"), "buckets")
    weight = met.groupBy("set_id").agg(F.sum("size").alias("weight"))
    places = classes.join(weight, "set_id", "left_semi").select("place.*")
    sets = scratch.table(rows_at(texts, places).select(full_set(size)("text").alias("s")).select("s.*"), "sets")
    known = weight.join(sets.select("set_id", "parity"), "set_id")
    members = scratch.table(met.select("band", "set_id", "n").join(known, "set_id"), "members")

    links = None
    for slots in LEADERS:
        now = _components(members, links, scratch)
        slot = F.pmod(F.xxhash64("set_id"), F.lit(slots)).alias("slot")
        best = F.max(F.struct("weight", "set_id", "n", "component", "parity")).alias("best")
        leaders = now.groupBy("band", slot).agg(best).select("band", "best.*")
        new = _verified(_candidates(now, leaders, percent), sets, percent)
        links = scratch.table(new if links is None else links.union(new), "links")

    now = _components(members, links, scratch)
    largest = now.groupBy("band", "component").count().groupBy("band").agg(
        F.max(F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("parts")
    )
    largest = largest.where("parts > 1").select("band", F.col("largest.component").alias("largest"))
    apart = scratch.table(salted_join(now, largest, "band"), "apart")
    rest = _verified(_candidates(apart, apart.where("component != largest"), percent), sets, percent)
    links = scratch.table(links.union(rest), "links")

    found = connected_components(links, "a", "b").select(F.col("vertex").alias("set_id"), "component_id")
    named = scratch.table(
        classes.join(found, "set_id", "left").select("set_id", "id", F.coalesce("component_id", "set_id").alias("part")), "named"
    )
    smallest = named.groupBy("part").agg(F.min("id").alias("component_id"))
    labels = named.join(smallest, "part").select("set_id", "part", "component_id")
    own = F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.drop("bands").join(labels, "set_id", "left").select("id", "n_shingles", "set_id", "part", own.alias("component_id"))


def one_per_component(docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without all but one document of each component; texts without words stay.

    The document with the smallest id stays. Of rows that repeat its id and
    text, one stays.
    """
    scratch = Scratch(docs.sparkSession, "one-per-component")
    found = components(docs, id_col, text, size, percent).where("set_id is not null and id <=> component_id")
    first = found.groupBy("part", "id", "set_id").agg(F.count(F.lit(1)).alias("copies"))
    first = first.groupBy("part").agg(F.min(F.struct("id", "set_id", "copies")).alias("first"))
    first = scratch.table(first.select(F.col("first.id").alias("_id"), F.col("first.set_id").alias("_set"), F.col("first.copies").alias("_copies")), "kept")
    own = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_own"), set_digest(size)(F.col(text).cast("string")).alias("_own_set"))
    same = F.col("_own").eqNullSafe(F.col("_id")) & (F.col("_own_set") == F.col("_set"))
    kept = own.join(first, same, "left").where("_own_set is null or _set is not null")
    if is_empty(first.where("_copies > 1")):
        return kept.select("_row.*")
    once = kept.where("_copies > 1").dropDuplicates(["_id", "_set"])
    return kept.where("_copies is null or _copies = 1").union(once).select("_row.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, on four-word shingles at a similarity of 0.8."""
    found = components(spark.read.parquet(f"{data_dir}/documents.parquet"), size=4)
    kept = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", kept)
