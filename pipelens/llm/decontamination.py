"""Benchmark passages in documents, also with other numbers, names and units.

Texts are canonicalised to templates: words are lower-cased and lose their
punctuation; a number, a name (a capitalised word inside a sentence) or a unit
becomes a placeholder of its type. Windows of 13 template words of the
benchmark are hashed and joined with those of every document. A match counts
when the slots of all its windows are consistent: each value of the item stands
for one value in the document and the other way round, so "Ann has 3 pens, Ann
buys 5" matches "Bob has 4 pens, Bob buys 9" but not "Bob has 4 pens, Tim buys
4". A capitalised word that opens a sentence may be a name or not, so templates
are made both ways. Windows are also hashed word by word, and one that occurs word for word
counts whatever was changed around it.

The windows of the benchmark are a table made by tasks. A bitmap of their keys,
of bounded size, tells the tasks that read documents which windows can match;
only those are written and joined with the table by key. A key that the bitmap
lets through by chance finds no partner in the join.

Defined results: null and empty texts match nothing; an item with fewer than 13
words has to occur whole, one with fewer than 8 is not searched for, and so are
template windows with fewer than 6 literal words; a window that several items
share counts for each of them, an item id that occurs twice is reported once, and
items without an id are named by null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipelens.llm.words import Words, mix, span_hashes, text_bytes, text_slices
from pipelens.operators.skew import balanced_join, fits_broadcast
from pipelens.storage import Scratch

WINDOW, SHORTEST, LITERALS = 13, 8, 6
#: Bits of the key bitmap for each key, and the powers of two between which its size stays (2^28 bits are 32 MB).
KEY_BITS, SMALLEST, LARGEST = 64, 16, 28
#: Places in a key from which its bits in the bitmap are taken.
PROBES = (0, 18, 36)

#: Words that become the placeholder of a unit, besides their plural with s.
UNITS = (
    "mm cm m km inch inches foot feet yard mile mg g kg gram kilogram ounce pound ton ml l litre liter gallon "
    "second minute hour day week month year dollar cent euro percent degree meter metre kilometer kilometre"
).split()

_GAP = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_DIGIT = np.array([0x30 <= b <= 0x39 for b in range(256)])
_UPPER = np.array([0x41 <= b <= 0x5A for b in range(256)])
_STOP = np.isin(np.arange(256), list(b".!?:\n"))
_SLOT = mix(np.arange(1, 4, dtype=np.uint64))


def _unit_hashes() -> np.ndarray:
    text = "".join(names := [*UNITS, *(u + "s" for u in UNITS)]).encode()
    end = np.cumsum([len(u) for u in names])
    return span_hashes(np.frombuffer(text, np.uint8), np.append(0, end[:-1]), end, fold_case=True)


_UNIT = _unit_hashes()


class Templates(Words):
    """Words with their own hash in ``value``, and their ``forms``.

    Each form is the hashes of the words, of their placeholder where they are slots, and which are slots: word by
    word, as a template, and as a template in which a capitalised word that opens a sentence is a name as well.
    """

    def __init__(self, column: pa.Array):
        super().__init__(column, fold_case=True, gaps=_GAP)
        lower = pc.utf8_lower(column)  # letters whose lower case has another length keep their case in the whole text
        lower = pc.if_else(pc.equal(pc.binary_length(lower), pc.binary_length(column)), lower, column)
        self.value = self.hash = span_hashes(text_bytes(lower)[0], self.start, self.end, fold_case=True)
        before = lambda flags: np.concatenate([[0], np.cumsum(flags)])
        digits, stops = before(_DIGIT[self.data]), before(_STOP[self.data])
        number = digits[self.end] - digits[self.start] == self.end - self.start
        previous = np.append(0, self.end[:-1])[: len(self.end)]
        opens = stops[self.start] > stops[previous]
        opens[self.first[:-1][self.count > 0]] = True
        upper = _UPPER[self.data[self.start]]
        unit = np.isin(self.value, _UNIT)
        self.forms = [(self.value, np.zeros(len(self.value), bool))]
        for name in (upper & ~opens, upper):
            placeholder = np.select([number, unit, name], [_SLOT[0], _SLOT[1], _SLOT[2]], self.value)
            self.forms.append((placeholder, number | name | unit))

    def keyed(self, size: int, form: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and key of the windows of ``size`` words in a form."""
        self.hash, slot = self.forms[form]
        start, key = self.windows(size)
        if form == 0:
            return start, mix(key)
        literal = np.concatenate([[0], np.cumsum(~slot)])
        enough = literal[start + size] - literal[start] >= LITERALS
        return start[enough], key[enough]


def key_bitmap(windows: DataFrame) -> np.ndarray:
    """Bitmap with a few bits set for each ``key`` of ``windows``, as 64-bit words."""
    power = int(np.clip(np.ceil(np.log2(KEY_BITS * max(1, windows.count()))), SMALLEST, LARGEST))
    places = F.array(*[F.shiftrightunsigned("key", k).bitwiseAND(F.lit((1 << power) - 1)) for k in PROBES])
    bits = windows.select(F.explode(places).alias("place"))
    words = bits.groupBy(F.shiftright("place", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (power - 6), np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _known(bitmap: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Positions of the keys that have all their bits in the bitmap."""
    at = np.arange(len(key))
    for k in PROBES:
        place = (key[at] >> np.uint64(k)) & np.uint64(64 * len(bitmap) - 1)
        at = at[(bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1]
    return at


def text_windows(rows: DataFrame, sizes: Iterable[int], bitmap: np.ndarray | None = None) -> DataFrame:
    """Windows of the last column of ``rows``, with the other columns, ``size``, ``key``, ``at`` (first word), ``form`` and ``slots``.

    With a ``bitmap`` these are the windows that it knows, and without one those
    to be searched for: all of the full size, and shorter ones that are a whole text.
    """
    sizes = list(sizes)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in text_slices(batch.column(batch.num_columns - 1)):
                t = Templates(part)
                for size in sizes:
                    for form, (_, slot) in enumerate(t.forms):
                        start, key = t.keyed(size, form)
                        if bitmap is not None:
                            kept = _known(bitmap, key)
                        else:
                            kept = np.flatnonzero((t.count[t.row[start]] == size) | (size == WINDOW))
                        if len(kept) == 0:
                            continue
                        start, key = start[kept], key[kept]
                        inside = start[:, None] + np.arange(size)
                        filled = slot[inside]
                        ends = np.concatenate([[0], np.cumsum(filled.sum(1))])
                        row = t.row[start]
                        columns = [c.take(pa.array(row + done)) for c in batch.columns[:-1]]
                        columns += [pa.array(np.full(len(start), size, np.int32)), pa.array(key.view(np.int64)), pa.array(start - t.first[row], pa.int64())]
                        columns += [pa.array(np.full(len(start), form, np.int32))]
                        columns += [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(t.value[inside][filled].view(np.int64)))]
                        yield pa.RecordBatch.from_arrays(columns, names)
                done += len(part)

    carried = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[:-1])
    names = [*rows.columns[:-1], "size", "key", "at", "form", "slots"]
    return rows.mapInArrow(windows, f"{carried}, size int, key long, at long, form int, slots array<long>")


def leaks(docs: DataFrame, benchmark: DataFrame, keep: str, text: str = "text", id_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(keep, item_id, n_windows, same_values)``: a row for each row of ``docs`` and ``benchmark`` item that occurs in it.

    ``n_windows`` counts the matching windows; ``same_values`` tells whether some of them have equal values.
    """
    scratch = Scratch(docs.sparkSession, "leaks")
    number = F.monotonically_increasing_id()
    items = benchmark.select(number.alias("item"), F.col(id_col).cast("long").alias("item_id"), F.col(item_text).cast("string").alias("text"))
    items = scratch.table(text_windows(items, range(SHORTEST, WINDOW + 1)), "items")
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())
    rows = docs.select(number.alias("row"), F.col(keep).alias("kept"), F.col(text).cast("string").alias("text"))
    found = scratch.table(text_windows(rows, sizes, key_bitmap(items)).drop("size"), "found")
    own = items.select("item", "item_id", "key", F.col("at").alias("own_at"), F.col("form").alias("own_form"), F.col("slots").alias("own"))
    pairs = balanced_join(found, own, "key").withColumn("offset", F.col("at") - F.col("own_at"))

    alignment = ["row", "kept", "item", "item_id", "offset", "form", "own_form"]
    aligned = pairs.groupBy(*alignment).agg(
        F.collect_set("at").alias("starts"), F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("slots", "own")))).alias("values")
    )
    one_to_one = [F.size(F.array_distinct(F.col(f"values.{side}"))) == F.size("values") for side in ("slots", "own")]
    same = F.forall("values", lambda v: v["slots"] == v["own"])
    place = F.transform("starts", lambda s: F.col("offset") * F.lit(1 << 32) + s)
    hits = aligned.where(one_to_one[0] & one_to_one[1]).groupBy("row", "kept", "item", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(place)))).cast("long").alias("n_windows"), F.max(same).alias("same_values")
    )
    hits = hits.groupBy("row", "kept", "item_id").agg(F.max("n_windows").alias("n_windows"), F.max("same_values").alias("same_values"))
    return hits.select(F.col("kept").alias(keep), "item_id", "n_windows", "same_values")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item occurs."""
    row, digest = F.struct("*").alias("row"), F.sha1(F.col(text).cast("string").cast("binary")).alias("digest")
    marked = docs.select(row, digest, F.col(text).alias("text"))
    leaked = leaks(marked, benchmark, "digest").select("digest").distinct()
    leaked = Scratch(docs.sparkSession, "leaked").table(leaked, "digests")
    leaked = F.broadcast(leaked) if fits_broadcast(leaked, rows=2_000_000) else leaked
    return marked.join(leaked, "digest", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, a row for each such pair."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), "doc_id")
