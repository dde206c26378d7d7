"""Ranked lexical search: the best documents for each of many queries.

Scores are BM25 sums in integers, so they do not depend on the order of work:
a term weighs ``floor(1000 ln((2N + 2) / (2df + 1)))`` and its occurrences
saturate with a document's length (k1 = 0.8, b = 0.9).

1. One pass over the texts writes an index of the terms that queries use: each
   document's length, terms and their counts. Spark sums up the statistics.
2. A task searches its documents in shards. For each query, the short posting
   lists are added up term at a time. Their sums then act as one more list, with
   bounds of its own, beside the long lists: documents are scored whole, block
   by block in the order of the blocks' upper bounds, until no block left can
   reach the worst of the best documents so far. Long lists, those of common
   words, are read only in the blocks visited.
3. The shards' best are ranked together.

Queries are collected in groups of at most about ``TERMS_AT_ONCE`` terms, so
the tasks' copy stays small; each group reads the texts once.

Terms are told apart by 64-bit hashes. Defined results: null and empty texts
hold no terms and don't count as documents; those without an id count, but are
not returned; a query without terms that occur has no result; queries of one id
are one query; rows that repeat a document are ranked one by one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from pipelens.llm.words import Words, mix, per_row, repeated, text_slices, within_rows
from pipelens.storage import Scratch

TERMS_AT_ONCE = 2_000_000
SHARD_DOCS, SHARD_POSTINGS, BLOCK_DOCS = 1 << 15, 1 << 22, 64
#: A posting list is long if it holds more than one document of a shard in this many.
LONG_SHARE = 50
#: Blocks scored before the bounds are looked at again.
_STEP = 8

#: Bytes that separate terms: ASCII other than letters and digits.
GAPS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


@F.arrow_udf(ArrayType(LongType()))
def text_terms(text: pa.Array) -> pa.Array:
    """The distinct terms of each text, as hashes."""
    parts = []
    for part in text_slices(text):
        w = Words(part, fold_case=True, gaps=GAPS)
        first = ~repeated(within_rows(w.hash, w.row))
        bounds = np.concatenate([[0], np.cumsum(per_row(first, w.first))]).astype(np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(w.hash[first].view(np.int64))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def _indexer(terms) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: its number of terms, and the places in ``terms`` (sorted hashes) of those it holds, with counts."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value
        for batch in batches:
            at = 0
            for part in text_slices(batch["text"]):
                w = Words(part, fold_case=True, gaps=GAPS)
                place = np.minimum(np.searchsorted(known, w.hash), len(known) - 1)
                held = known[place] == w.hash
                pairs, count = np.unique(w.row[held] * len(known) + place[held], return_counts=True)
                row, term = np.divmod(pairs, len(known))
                bounds = pa.array(np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (term, count)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(at, len(part)), pa.array(w.count.astype(np.int64)), *lists], names=["id", "n", "terms", "counts"]
                )
                at += len(part)

    return index


def saturated(count: np.ndarray, n: np.ndarray, docs: int, words: int) -> np.ndarray:
    """A term's share of its weight, in millionths, by its count in a document of ``n`` terms; all in integers."""
    length = 10 + 90 * n * docs // words
    return 1_000_000_000 * count // (1000 * count + 8 * length)


class Shard:
    """Posting lists of some documents, ordered by term, with upper bounds per block of documents for the long ones."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, score: np.ndarray, terms: int):
        self.ids = ids
        self.blocks = -(-len(ids) // BLOCK_DOCS)
        order = np.argsort(term, kind="stable")
        self.doc, self.score = doc[order], score[order]
        self.first = np.searchsorted(term[order], np.arange(terms + 1))
        size = np.diff(self.first)
        self.long = size * LONG_SHARE > len(ids)
        rows = np.flatnonzero(self.long)
        self.row = np.full(terms, -1)
        self.row[rows] = np.arange(len(rows))
        edges = np.arange(self.blocks + 1) * BLOCK_DOCS
        self.starts = np.array(
            [self.first[t] + np.searchsorted(self.doc[self.first[t] : self.first[t + 1]], edges) for t in rows], np.int64
        ).reshape(len(rows), -1)
        self.bounds = np.zeros((len(rows), self.blocks), np.int64)
        for row, t in enumerate(rows):
            part = slice(self.first[t], self.first[t + 1])
            np.maximum.at(self.bounds[row], self.doc[part] // BLOCK_DOCS, self.score[part])

    def search(self, terms: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best ``(scores, ids)`` of this shard and those in ``best``, highest score and smallest id first."""
        sums = np.zeros(self.blocks * BLOCK_DOCS, np.int64)
        for t in terms[~self.long[terms]]:
            part = slice(self.first[t], self.first[t + 1])
            sums[self.doc[part]] += self.score[part]
        rows = self.row[terms[self.long[terms]]]
        bound = sums.reshape(-1, BLOCK_DOCS).max(axis=1) + self.bounds[rows].sum(axis=0)
        order = np.argsort(-bound, kind="stable")
        for at in range(0, len(order), _STEP):
            least = best[0][-1] if len(best[0]) == k else 1
            blocks = order[at : at + _STEP]
            blocks = blocks[bound[blocks] >= least]
            if not len(blocks):
                break
            start = self.starts[rows][:, blocks].reshape(-1)
            size = self.starts[rows][:, blocks + 1].reshape(-1) - start
            posting = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            np.add.at(sums, self.doc[posting], self.score[posting])
            docs = (blocks[:, None] * BLOCK_DOCS + np.arange(BLOCK_DOCS)).reshape(-1)
            docs = docs[sums[docs] >= least]
            score, ids = np.concatenate([best[0], sums[docs]]), np.concatenate([best[1], self.ids[docs]])
            first = np.lexsort((ids, -score))[:k]
            best = score[first], ids[first]
        return best


def _shards(batches: Iterator[pa.RecordBatch], weights: np.ndarray, docs: int, words: int) -> Iterator[Shard]:
    """Consecutive documents of an index as shards."""

    def shard(held: list[pa.RecordBatch]) -> Shard:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, n = table["id"].to_numpy(), table["n"].to_numpy()
        doc = np.repeat(np.arange(len(ids)), table["terms"].combine_chunks().value_lengths().to_numpy())
        term, count = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        return Shard(ids, doc, term, weights[term] * saturated(count, n[doc], docs, words), len(weights))

    held, rows, postings = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows, postings = rows + len(batch), postings + len(batch["terms"].flatten())
        if rows >= SHARD_DOCS or postings >= SHARD_POSTINGS:
            yield shard(held)
            held, rows, postings = [], 0, 0
    if rows:
        yield shard(held)


def _search_group(docs: DataFrame, queries: pa.Table, item_type: str, k: int, scratch: Scratch) -> DataFrame:
    """``(query_id, id, score)``: candidates for the ``k`` best documents of each of ``queries`` (query_id, terms)."""
    spark = docs.sparkSession
    lists = queries["terms"].combine_chunks()
    hashes = lists.flatten().to_numpy().view(np.uint64)
    known, place = np.unique(hashes, return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    terms = spark.sparkContext.broadcast(known)
    index = scratch.table(docs.mapInArrow(_indexer(terms), "id long, n long, terms array<int>, counts array<int>"), "index")
    n_docs, n_words = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")).toArrow()
    weights = np.zeros(len(known), np.int64)
    weights[held["term"].to_numpy()] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held["df"].to_pylist()]
    asked = spark.sparkContext.broadcast((queries["query_id"].combine_chunks(), place, bounds, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, place, bounds, weights = asked.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(query)
        for shard in _shards(batches, weights, n_docs, n_words):
            best = [shard.search(place[a:b], k, found) for a, b, found in zip(bounds[:-1], bounds[1:], best)]
        source = np.repeat(np.arange(len(query)), [len(score) for score, _ in best])
        if len(source):
            score, ids = (np.concatenate(x) for x in zip(*best))
            yield pa.RecordBatch.from_arrays([query.take(pa.array(source)), pa.array(ids), pa.array(score)], names=["query_id", "id", "score"])

    return index.where("id is not null").mapInArrow(search, f"query_id {item_type}, id long, score long")


def ranked(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text: str = "text", query_id: str = "item_id", query: str = "text") -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` best documents above a score of 0 for each query, equal ones by id."""
    scratch = Scratch(docs.sparkSession, "ranked-search")
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    asked = queries.select(F.col(query_id).alias("query_id"), text_terms(F.col(query).cast("string")).alias("terms"))
    asked = asked.groupBy("query_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where("size(terms) > 0")
    asked = scratch.table(asked, "queries")
    kind = asked.schema["query_id"].dataType.simpleString()
    groups = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE)
    group = F.pmod(F.xxhash64("query_id"), F.lit(max(1, groups)))
    found = [_search_group(slim, asked.where(group == g).toArrow(), kind, k, scratch) for g in range(groups)]
    if not found:
        return docs.sparkSession.createDataFrame([], f"query_id {kind}, rank int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return reduce(DataFrame.union, found).select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked(docs, items).withColumnsRenamed({"query_id": "item_id", "id": "doc_id"})
