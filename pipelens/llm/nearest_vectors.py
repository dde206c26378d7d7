"""Approximate nearest neighbours along shifted Hilbert curves.

1. Equal vectors form one entry with its ``k`` + 1 smallest ids; more copies
   can appear in no answer.
2. Each entry is projected onto a few random axes per curve, shifted, and
   placed on a Hilbert curve. Spark sorts the entries of each curve by range
   partitions; consecutive entries form blocks of equal size.
3. A query compares itself with the blocks around its own place on every curve.
   A task holds some consecutive queries of a curve and streams the blocks in
   their windows. The candidates of all curves are merged and ranked by their
   exact inner products.
4. The width of the windows is fitted: for a sample of at most about
   ``FIT_QUERIES`` queries the true neighbours are found over all blocks, and
   the windows become as wide as ``recall`` of them need. Clustered vectors need
   a block or two. Vectors without any structure need wide windows, since no
   ordering keeps their neighbours together.

Larger inner products are nearer. For vectors of different lengths one axis
more makes the nearest by inner product the nearest by distance (Bachrach et
al., "Speeding Up the Xbox Recommender System Using a Euclidean Transformation
for Inner-Product Spaces", 2014), which the curves need.

Defined results: vectors that are null, zero, of another length than most, or
that hold null or non-finite components neither ask nor answer, nor do rows
without an id. Equal scores are ordered by id. A row never answers its own id;
rows that repeat an id and its vector count once. Without two usable ids the
result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from pipelens.operators.skew import salted_join
from pipelens.storage import Scratch

CURVES, AXES, BITS = 4, 4, 12
BLOCK_ROWS = 4096
#: Most blocks that one task compares with a group of queries.
BLOCKS_PER_TASK = 64
#: Expected sizes of the samples that the curves and the windows are fitted to.
FIT_ROWS, FIT_QUERIES = 5000, 200
_QUERIES_AT_ONCE, _PAIRS_AT_ONCE = 256, 1 << 16


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whose columns are coordinates below ``2**bits``.

    Follows Skilling, "Programming the Hilbert curve", 2004, for all rows at once.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swapped)
            if axis is not axes[0]:
                axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(axes.shape[1], np.int64)
    for bit in range(1, bits):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= flips
    key = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """The vectors of a list column as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


class Curves:
    """Several Hilbert orderings, each with its own random axes and shift, spread by a sample of the vectors."""

    def __init__(self, sample: np.ndarray, longest: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.longest = longest
        dims = sample.shape[1] + 1
        axes = min(AXES, dims)
        turns = [np.linalg.qr(rng.normal(size=(dims, dims)))[0][:, :axes] for _ in range(CURVES)]
        self.axes = np.concatenate(turns, axis=1)
        self.shift = rng.uniform(0, 0.5, self.axes.shape[1])
        seen = self._lengthened(sample) @ self.axes
        self.centre, self.spread = seen.mean(axis=0), np.maximum(seen.std(axis=0), 1e-12 * longest)

    def _lengthened(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.longest**2 - (vectors**2).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])

    def keys(self, vectors: np.ndarray, asks: np.ndarray) -> np.ndarray:
        """Keys (rows x curves); rows marked in ``asks`` are placed where their nearest entries would be."""
        norm = np.sqrt((vectors**2).sum(axis=1))
        scaled = np.where(asks, self.longest / np.maximum(norm, np.finfo(float).tiny), 1.0)
        at = (self._lengthened(vectors * scaled[:, None]) @ self.axes - self.centre) / self.spread
        unit = (1 / (1 + np.exp(-np.clip(at, -30, 30))) + self.shift) / 1.5
        cells = np.minimum((unit * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)
        parts = np.split(cells, CURVES, axis=1)
        return np.column_stack([hilbert_keys(part, BITS) for part in parts])

    def column(self, vector: str, asks: str) -> Column:
        """The keys of a vector column as an array with one key per curve."""

        @F.arrow_udf(ArrayType(LongType()))
        def keys(v: pa.Array, ask: pa.Array) -> pa.Array:
            if len(v) == 0:
                return pa.array([], pa.list_(pa.int64()))
            found = self.keys(matrix(v, self.axes.shape[0] - 1), np.asarray(ask.to_numpy(zero_copy_only=False), bool))
            bounds = np.arange(len(v) + 1, dtype=np.int32) * CURVES
            return pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.reshape(-1)))

        return keys(vector, asks)


def best_pairs(
    asks: np.ndarray, entries: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row of asks, row of entries, score)`` of the ``k`` entries with the largest inner product per row of ``asks``.

    Pairs below the row's ``floor`` may be missing. Scores are summed alike for every pair, so they don't depend on
    the block; equal ones go to the smaller id.
    """
    rough = asks @ entries.T
    size = np.sqrt((asks**2).sum(axis=1) * (entries**2).sum(axis=1).max())
    if len(entries) > k:
        floor = np.maximum(floor, np.partition(rough, len(entries) - k, axis=1)[:, len(entries) - k])
    one, two = np.nonzero(rough >= (floor - 1e-12 * size)[:, None])
    score = np.concatenate([np.zeros(0)] + [
        (asks[one[at : at + _PAIRS_AT_ONCE]] * entries[two[at : at + _PAIRS_AT_ONCE]]).sum(axis=1)
        for at in range(0, len(one), _PAIRS_AT_ONCE)
    ])
    first = _first(one, score, ids[two], k)
    return one[first], two[first], score[first]


def _first(row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` best pairs of each row, ordered by row."""
    order = np.lexsort((ids, -score, row))
    row = row[order]
    return order[np.arange(len(row)) - np.searchsorted(row, row) < k]


class Questions:
    """Some queries in the order of a curve, with the best entries that each has met so far."""

    def __init__(self, held: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int, width: int):
        self.vectors, self.names, self.own = (np.concatenate(part) for part in zip(*held))
        self.k, self.width = k, width
        self.floor = np.full(len(self.own), -np.inf)
        self.best = (np.zeros(0, np.int64),) * 3 + (np.zeros(0),)

    def meet(self, block: int, vectors: np.ndarray, entry: np.ndarray, ids: np.ndarray) -> None:
        """Compare the queries whose windows hold ``block`` with entries of that block."""
        first, last = np.searchsorted(self.own, [block - self.width, block + self.width + 1])
        found = [self.best]
        for at in range(first, last, _QUERIES_AT_ONCE):
            to = min(last, at + _QUERIES_AT_ONCE)
            one, two, score = best_pairs(self.vectors[at:to], vectors, ids, self.k, self.floor[at:to])
            found.append((one + at, entry[two], ids[two], score))
        row, entry, ids, score = (np.concatenate(part) for part in zip(*found))
        kept = _first(row, score, ids, self.k)
        row, score = row[kept], score[kept]
        self.best = row, entry[kept], ids[kept], score
        ends = np.flatnonzero(np.diff(row, append=-1))
        full = np.bincount(row, minlength=len(self.own))[row[ends]] == self.k
        self.floor[row[ends[full]]] = score[ends[full]]

    def answers(self) -> pa.RecordBatch:
        row, entry, ids, score = self.best
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.names[row], entry, ids, score)], names=["query", "entry", "id", "score"])


def _searcher(dims: int, k: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find the best entries of each group of queries; a group's queries come first and are held, entries stream."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, asking = None, [], None
        for batch in batches:
            keys = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("curve", "band", "part", "asks", "block")])
            entry, least = batch["entry"].to_numpy(), batch["id"].to_numpy()
            vectors = matrix(batch["v"], dims)
            edges = [0, *(np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1), len(keys)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                *group, asks, block = keys[a].tolist()
                if group != now:
                    if asking:
                        yield asking.answers()
                    now, held, asking = group, [], None
                if asks:
                    held.append((vectors[a:b], entry[a:b], np.full(b - a, block)))
                elif held:
                    asking = asking or Questions(held, k, width)
                    asking.meet(block, vectors[a:b], entry[a:b], least[a:b])
        if asking:
            yield asking.answers()

    return search


def usable_vectors(table: DataFrame, id_col: str, vector: str, asked: Column) -> DataFrame:
    """``(id, v, name, asked)`` of the rows that take part; equal vectors have equal names."""
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("v"), F.coalesce(asked, F.lit(False)).alias("asked"))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
    size = rows.agg(F.mode(F.size("v"), True)).first()[0]
    named = rows.where(F.size("v") == F.lit(size or 0))
    return named.withColumn("name", F.concat(F.hex(F.xxhash64("v")), F.lit("-"), F.hex(F.xxhash64(F.lit(1), "v"))))


def _placed(keyed: DataFrame, scratch: Scratch, block_rows: int) -> DataFrame:
    """``(curve, entry, asks, block)``: blocks of ``block_rows`` consecutive rows in the order of each curve's keys."""
    order = ["curve", "key", "asks", "entry"]
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at")
    ranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = scratch.table(ranged.select("curve", "entry", "asks", F.spark_partition_id().alias("part"), within), "ordered")
    parts = ranged.groupBy("curve", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("curve").orderBy("part")) - F.col("n") - F.col("first")
    rank = F.col("at") + F.col("before")
    joined = ranged.join(F.broadcast(parts.select("curve", "part", before.alias("before"))), ["curve", "part"])
    return scratch.table(joined.select("curve", "entry", "asks", F.floor(rank / block_rows).alias("block")), "places")


def nearest(
    table: DataFrame, asked: Column, k: int = 20, id_col: str = "vec_id", vector: str = "embedding",
    recall: float = 0.95, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest other rows of each row of ``table`` for which ``asked`` holds."""
    spark = table.sparkSession
    scratch = Scratch(spark, "nearest-vectors")
    rows = usable_vectors(table, id_col, vector, asked)
    smallest = F.dense_rank().over(Window.partitionBy("name").orderBy("id"))
    questions = rows.where("asked").select("name", F.col("id").alias("query_id")).distinct()
    entries = (
        rows.select("name", "id", "v", smallest.alias("place")).where(F.col("place") <= k + 1)
        .groupBy("name").agg(F.array_sort(F.collect_set("id")).alias("ids"), F.first("v").alias("v"))
        .join(questions.select("name", F.lit(True).alias("asks")).distinct(), "name", "left")
        .select("name", "ids", "v", F.coalesce("asks", F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("entry"))
    )
    entries = scratch.table(entries, "entries")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    n, n_asks, longest, dims = entries.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(norm), F.max(F.size("v"))).first()
    if not n_asks:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    sampled = lambda size, total: F.pmod(F.xxhash64("entry"), F.lit(total)) < size
    sample = matrix(entries.where(sampled(FIT_ROWS, n)).select("v").toArrow()["v"].combine_chunks(), dims)
    curves = Curves(sample if len(sample) else np.ones((1, dims)), longest)

    both = entries.select("entry", "v", F.explode(F.when(F.col("asks"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("asks"))
    keyed = both.select("entry", "asks", F.posexplode(curves.column("v", "asks")).alias("curve", "key"))
    places = _placed(keyed, scratch, block_rows)
    vectors = entries.select("entry", F.col("ids")[0].alias("id"), "v")
    columns = ["curve", "band", "part", "asks", "block", "entry", "id", "v"]
    members = places.where("not asks").join(vectors, "entry")
    blocks = places.groupBy("curve").agg((F.max("block") + 1).alias("blocks"))

    def search(asking: DataFrame, members: DataFrame, width: int, label: str) -> DataFrame:
        """Best pairs of each query (curve, entry, own) in the blocks up to ``width`` away from its own."""
        before = F.sum("n").over(Window.partitionBy("curve").orderBy("own")) - F.col("n")
        bands = asking.groupBy("curve", "own").agg(F.count(F.lit(1)).alias("n"))
        bands = bands.select("curve", "own", F.floor(before / block_rows).alias("band")).join(F.broadcast(blocks), "curve")
        first, last = F.greatest(F.lit(0), F.min("own") - width), F.least(F.max("blocks") - 1, F.max("own") + width)
        reach = bands.groupBy("curve", "band").agg(first.alias("first"), last.alias("last"))
        met = reach.select("curve", "band", F.explode(F.sequence("first", "last")).alias("block"))
        met = members.join(met, ["curve", "block"]).withColumn("part", F.floor(F.col("block") / BLOCKS_PER_TASK))
        parts = F.sequence(F.floor(F.col("first") / BLOCKS_PER_TASK), F.floor(F.col("last") / BLOCKS_PER_TASK))
        asks = (
            asking.join(bands, ["curve", "own"]).join(reach, ["curve", "band"]).join(vectors, "entry")
            .withColumn("part", F.explode(parts)).withColumns({"asks": F.lit(True), "block": F.col("own")})
        )
        both = met.select(columns).union(asks.select(columns)).repartition("curve", "band", "part")
        both = both.sortWithinPartitions("curve", "band", "part", F.desc("asks"), "block")
        found = both.mapInArrow(_searcher(dims, k + 1, width), "query long, entry long, id long, score double").distinct()
        best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        return scratch.table(found.withColumn("place", best).where(F.col("place") <= k + 1), label)

    asking = places.where("asks").select("curve", "entry", F.col("block").alias("own"))
    width = 0
    if n + n_asks > block_rows:
        few = asking.where((F.col("curve") == 0) & sampled(FIT_QUERIES, n_asks))
        truth = search(few, members.where("curve = 0"), (n + n_asks) // block_rows + 1, "sample").where("query != entry")
        theirs = places.where("not asks").select("entry", "curve", "block").join(F.broadcast(truth.select("query", "entry")), "entry")
        own = asking.withColumnRenamed("entry", "query").join(F.broadcast(truth.select("query").distinct()), "query", "left_semi")
        apart = theirs.join(F.broadcast(own), ["query", "curve"])
        nearest_curve = apart.groupBy("query", "entry").agg(F.min(F.abs(F.col("block") - F.col("own"))).alias("gap"))
        width = int(np.ceil(nearest_curve.agg(F.percentile("gap", F.lit(recall))).first()[0] or 0))
    found = search(asking, members, width, "found")

    ids = entries.select("entry", "ids")
    each = found.join(ids, "entry").select("query", "score", F.explode("ids").alias("id"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    best = each.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("query").agg(
        F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("best")
    )
    answers = best.join(entries.select(F.col("entry").alias("query"), "name"), "query").select("name", "best")
    others = F.slice(F.filter("best", lambda x: x["id"] != F.col("query_id")), 1, k)
    ranked = salted_join(questions, answers, "name").select("query_id", F.posexplode(others).alias("at", "one"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("one.id").alias("id"), F.col("one.score").alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20, among all other rows."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(table, F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")
