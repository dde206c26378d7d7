"""Groups spelling variants of words under their most frequent form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Comparing all pairs of words is out of reach, so each word makes its
own neighbours:

1. The words of the vocabulary go into blocked Bloom filters, one per word
   length. Spark builds them by aggregating bit masks; together they have at
   most ``FILTER_BYTES``, so they can be broadcast. A larger vocabulary fills
   them more and lets more false hits pass, but never hides a word.
2. Each word makes its deletions and replacements (an insertion is a deletion
   seen from the longer word) and looks them up in the filters. An edit's hash
   follows from the word's own, so only hits become strings.
3. The hits are joined with the vocabulary, which drops the false ones.

Defined results: null words are ignored; a word without near words, or without
one that is ``ratio`` times as frequent, is its own root; of equally frequent
near words the first in code-point order is the form. Words of any length are
worked on in slices of their letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pipelens.llm.words import mix
from pipelens.storage import Scratch, is_empty

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Most bytes that the filters have together, and bits per word below that.
FILTER_BYTES, BITS_PER_WORD = 64 << 20, 16
LANES, LANE_BITS = 8, 32
#: Words from this length on share one filter.
LONGEST = 32
#: A task's share of the vocabulary; each word makes some hundred edits.
WORDS_PER_TASK = 10_000
_LETTERS_AT_ONCE = 1 << 13

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_HASH = StructType([StructField("at", LongType()), StructField("bits", LongType())])


def _keys(total: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place in the filter (before the modulo) and bits of words, from their letter sums and lengths."""
    h = mix(total + length.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    return (h >> np.uint64(2)).astype(np.int64), (mix(h) >> np.uint64(24)).astype(np.int64)


class Letters:
    """The letters of some words end to end, with the sums that give the hash of a word and of its edits."""

    def __init__(self, words: list[str]):
        self.length = np.array([len(w) for w in words], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.word = np.repeat(np.arange(len(words)), self.length)
        self.place = np.arange(len(self.code)) - self.start[self.word]
        powers = np.full(int(self.length.max(initial=0)) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.power = np.multiply.accumulate(powers)[self.place]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.code) * self.power, dtype=np.uint64)])
        self.total = self.sums[self.start + self.length] - self.sums[self.start]


@F.arrow_udf(_HASH)
def word_keys(word: pa.Array) -> pa.Array:
    """The place and bits of each word in its filter."""
    found = Letters(word.to_pylist())
    return pa.StructArray.from_arrays([pa.array(x) for x in _keys(found.total, found.length)], names=["at", "bits"])


class Filters:
    """Blocked Bloom filters, one per word length: a word sets one bit in each lane of one block."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = np.maximum(blocks, 1)
        self.first = np.cumsum(self.blocks) - self.blocks
        self.lanes = np.zeros((int(self.blocks.sum()), LANES), np.uint32)

    @classmethod
    def of(cls, words: DataFrame, size: int) -> Filters:
        """The filters of all ``words`` with at most about ``size`` bytes; only their bits reach the driver."""
        shard = F.least(F.char_length("word"), F.lit(LONGEST)).alias("shard")
        counts = dict(words.groupBy(shard).agg(F.count(F.lit(1))).collect())
        per_word = min(BITS_PER_WORD, 8 * size / max(1, sum(counts.values())))
        filters = cls(np.array([int(counts.get(k, 0) * per_word / (LANES * LANE_BITS)) for k in range(LONGEST + 1)]))
        blocks = F.array(*(F.lit(int(b)) for b in filters.blocks))
        keyed = words.select(shard, word_keys("word").alias("k")).select("shard", (F.col("k.at") % blocks[F.col("shard")]).alias("block"), "k.bits")
        masks = [F.expr(f"bit_or(shiftleft(1L, cast(shiftright(bits, {5 * k}) & 31 as int)))").alias(f"lane{k}") for k in range(LANES)]
        found = keyed.groupBy("shard", "block").agg(*masks).toArrow()
        row = filters.first[found["shard"].to_numpy()] + found["block"].to_numpy()
        filters.lanes[row] = np.column_stack([found[f"lane{k}"].to_numpy() for k in range(LANES)])
        return filters

    def hits(self, total: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Indexes of the words, given by letter sum and length, that may be in the vocabulary."""
        at, bits = _keys(total, length)
        shard = np.minimum(length, LONGEST)
        row = self.first[shard] + at % self.blocks[shard]
        left = np.arange(len(row))
        for lane in range(LANES):
            bit = (bits[left] >> (5 * lane)) & 31
            left = left[(self.lanes[row[left], lane] >> bit.astype(np.uint32)) & 1 == 1]
        return left


def probable_neighbours(words: list[str], filters: Filters, alphabet: np.ndarray) -> Iterator[tuple[int, str]]:
    """``(index of the word, edited word)`` for each deletion, and each replacement by a later letter, that the filters let pass."""
    w = Letters(words)
    weights = mix(alphabet.astype(np.uint32))
    for a in range(0, len(w.code), _LETTERS_AT_ONCE):
        i = np.arange(a, min(len(w.code), a + _LETTERS_AT_ONCE))
        i = i[(w.place[i] == 0) | (w.code[i] != w.code[i - 1])]
        word = w.word[i]
        after = w.sums[w.start[word] + w.length[word]] - w.sums[i + 1]
        total = w.sums[i] - w.sums[w.start[word]] + after * _INVERSE
        for hit in filters.hits(total, w.length[word] - 1):
            text, place = words[word[hit]], w.place[i[hit]]
            yield word[hit], text[:place] + text[place + 1 :]

        i = np.arange(a, min(len(w.code), a + _LETTERS_AT_ONCE))
        one, other = np.nonzero(alphabet[None, :] > w.code[i][:, None])
        i = i[one]
        word = w.word[i]
        total = w.total[word] + (weights[other] - mix(w.code[i])) * w.power[i]
        for hit in filters.hits(total, w.length[word]):
            text, place = words[word[hit]], w.place[i[hit]]
            yield word[hit], text[:place] + chr(alphabet[other[hit]]) + text[place + 1 :]


def near_words(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``(word, n, near, near_n)`` both ways for all near pairs of a written table of distinct ``(word, n)``."""
    spark = words.sparkSession
    total = words.count()
    filters = spark.sparkContext.broadcast(Filters.of(words, filter_bytes))
    letters = words.select(F.explode(F.split("word", "")).alias("c")).where("c != ''").distinct().collect()
    alphabet = np.array(sorted(ord(r.c) for r in letters), np.uint32)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, n = batch["word"].to_pylist(), batch["n"].to_numpy()
            found = list(probable_neighbours(own, filters.value, alphabet))
            source = np.array([k for k, _ in found], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["word"].take(pa.array(source)), pa.array(n[source]), pa.array([w for _, w in found], pa.string())],
                names=["word", "n", "near"],
            )

    spread = words.select("word", "n").repartition(max(1, -(-total // WORDS_PER_TASK)))
    found = spread.mapInArrow(search, "word string, n long, near string")
    pairs = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``(word, root)``: where following ``form`` from each word ends. Forms grow in frequency, so there is no cycle."""
    roots = scratch.table(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.table(roots.join(further, "root", "left").select("word", "root", "next"), "roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if is_empty(moved.where("next is not null")):
            return roots


def document_words(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, word)`` for every run of Latin letters in the whole texts; only A-Z is lower-cased."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    runs = F.regexp_extract_all(F.translate(F.col(text).cast("string"), upper, lower), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word"))


def spelling_variants(words: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` per distinct word of the column ``word``, one row per occurrence.

    Words with fewer than ``shortest`` letters or ``least`` occurrences are left out. ``form`` is the most frequent
    near word if it has at least ``ratio`` times the word's occurrences; ``root`` is where the forms lead.
    """
    scratch = Scratch(words.sparkSession, "spelling-variants")
    counted = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    known = scratch.table(counted.where(F.col("n") >= least), "words")
    near = near_words(known, filter_bytes).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    )
    better = F.col("best.near_n") >= ratio * F.col("n")
    near = scratch.table(
        near.select("word", "n_near", F.when(better, F.col("best.near")).alias("form"), F.when(better, F.col("best.near_n")).alias("form_n")), "near"
    )
    roots = _roots(near.where("form is not null"), scratch)
    return known.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
