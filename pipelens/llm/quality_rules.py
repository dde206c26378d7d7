"""Quality filter by weak supervision.

Simple rules over text statistics each vote *good*, *bad* or *abstain* on a
document. No rule decides alone: expectation-maximisation over the votes of
all documents estimates how often each rule is right for good and for bad
documents, and a document is kept when its posterior probability of being good
reaches the threshold.

The votes of a document form one of at most 3^8 patterns, so the estimation
reads an aggregate of bounded size: the number of documents per pattern.

Defined results: a null or empty text has no words and all counts 0; repeated
rows are judged alike, each on its own; other columns do not matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pipelens.llm.words import SPACE, Words, per_row, repeated, span_hashes, text_slices, within_rows

REPEAT_WINDOW = 8
STATS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_letters", "n_echo_words", "n_plain_words",
)

_SYMBOL, _UPPER, _LETTER, _STOP = (np.zeros(256, bool) for _ in range(4))
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[ord("A") : ord("Z") + 1] = True
_LETTER[ord("a") : ord("z") + 1] = True
_LETTER |= _UPPER
_STOP[list(b".,;:?!")] = True


def _stats(column: pa.Array) -> np.ndarray:
    w = Words(column)
    data, bounds = w.data, w.offsets
    count = lambda flags: per_row(flags, bounds)

    cut = data == ord("\n")
    start = np.union1d(np.flatnonzero(cut) + 1, bounds[:-1][np.diff(bounds) > 0])
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end = end - (cut[end - 1] if len(end) else 0)
    spoken = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    start, end = start[spoken], end[spoken]
    row = np.searchsorted(bounds, start, "right") - 1
    again = repeated(within_rows(span_hashes(data, start, end), row))

    at, window = w.windows(REPEAT_WINDOW)
    at = at[repeated(within_rows(window, w.row[at]), keep=False)]
    depth = np.zeros(len(w.hash) + 1, np.int64)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + REPEAT_WINDOW, -1)

    echo = np.zeros(len(w.hash), bool)
    echo[1:] = (w.hash[1:] == w.hash[:-1]) & (w.row[1:] == w.row[:-1])
    odd = np.concatenate([[0], np.cumsum(~_LETTER[data] & (data < 0x80))])
    plain = odd[w.end] - odd[w.start] == _STOP[data[w.end - 1]]
    plain &= w.end - w.start > _STOP[data[w.end - 1]]
    return np.stack([
        w.count,
        count(~SPACE[data] & ((data & 0xC0) != 0x80)),
        count(_SYMBOL[data]),
        np.bincount(row[again], minlength=w.rows),
        per_row(np.cumsum(depth[:-1]) > 0, w.first),
        np.bincount(row, minlength=w.rows),
        count(_UPPER[data]),
        count(_LETTER[data]),
        per_row(echo, w.first),
        per_row(plain, w.first),
    ])


@F.arrow_udf(StructType([StructField(name, LongType()) for name in STATS]))
def text_stats(text: pa.Array) -> pa.Array:
    """Counts of a text, named as in ``STATS``; lines are those with a word, an echo repeats the word before it,
    a plain word has only letters and at most a stop after them."""
    parts = [_stats(part) for part in text_slices(text)]
    table = np.concatenate(parts, axis=1) if parts else np.zeros((len(STATS), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in table], names=list(STATS))


def rule_votes(stats: Column) -> dict[str, Column]:
    """The rules: 0 for bad, 1 for abstain, 2 for good. All but the last only ever vote bad."""
    s = lambda name: stats[name].cast("double")
    share = lambda part, whole: F.when(s(whole) > 0, s(part) / s(whole))
    bad = lambda test: F.when(test, 0).otherwise(1)
    plain = share("n_plain_words", "n_words")
    return {
        "short": bad(s("n_words") < 20),
        "symbols": bad(share("n_symbols", "n_words") >= 0.25),
        "repeats": bad(share("n_repeat_words", "n_words") > 0.3),
        "same_lines": bad(share("n_dup_lines", "n_lines") >= 0.3),
        "capitals": bad(share("n_upper", "n_letters") >= 0.4),
        "echoes": bad(share("n_echo_words", "n_words") >= 0.2),
        "word_length": bad(~share("word_chars", "n_words").between(2, 15)),
        "prose": F.when(plain >= 0.8, 2).when(plain < 0.6, 0).otherwise(1),
    }


def vote_pattern(stats: Column) -> Column:
    """All votes of a document as one text, a digit for each rule."""
    return F.concat(*[v.cast("string") for v in rule_votes(stats).values()])


def estimate_posteriors(patterns: list[str], counts: list[int], rounds: int = 500, tolerance: float = 1e-9) -> np.ndarray:
    """Posterior probability of *good* for each vote pattern, from the number of documents with it.

    Each class has its own distribution over the three votes of each rule
    (two-class Dawid-Skene model). The start is the majority of the votes. The
    estimates carry one pseudo-document per vote that is in favour of the rule,
    so a rule that hardly ever votes keeps its meaning.
    """
    votes = np.array([[int(v) for v in p] for p in patterns])
    weight = np.array(counts, float)
    one_hot = (votes[:, :, None] == np.arange(3)).astype(float)
    good = np.where((votes == 0).sum(1) > 0, 0.1, 0.95)
    prior = np.array([[4.0, 2.0, 1.0], [1.0, 2.0, 4.0]])
    for _ in range(rounds):
        by_class = np.stack([1 - good, good])
        seen = np.einsum("cp,prv->crv", by_class * weight, one_hot) + prior[:, None, :]
        chance = seen / seen.sum(2, keepdims=True)
        share = (by_class * weight).sum(1) + 1
        score = np.einsum("prv,crv->cp", one_hot, np.log(chance)) + np.log(share / share.sum())[:, None]
        new = 1 / (1 + np.exp(np.clip(score[0] - score[1], -700, 700)))
        done, good = np.abs(new - good).max() < tolerance, new
        if done:
            break
    return good


def pattern_posteriors(spark: SparkSession, patterns: DataFrame) -> DataFrame:
    """``(pattern, p_good)`` for the vote patterns of a corpus, one row of ``patterns`` per document."""
    rows = patterns.groupBy("pattern").count().orderBy("pattern").collect()
    good = estimate_posteriors([r[0] for r in rows], [r[1] for r in rows]) if rows else []
    table = [(r[0], float(p)) for r, p in zip(rows, good, strict=True)]
    return spark.createDataFrame(table, "pattern string, p_good double")


def judged(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` plus one struct column ``quality``: the counts, ``base_failed``, ``p_good`` and ``kept``.

    ``base_failed`` marks texts of under 20 words and texts in which over 30 %
    of the words lie in repeated windows; they are never kept. A column named
    ``quality`` is replaced.
    """
    own = docs.withColumn("quality", text_stats(F.col(text).cast("string")))
    votes = docs.select(vote_pattern(text_stats(F.col(text).cast("string"))).alias("pattern"))
    posterior = pattern_posteriors(docs.sparkSession, votes).select(
        F.col("pattern").alias("_pattern"), F.col("p_good").alias("_p_good")
    )
    q = F.col("quality")
    failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
    joined = own.join(F.broadcast(posterior), vote_pattern(q) == F.col("_pattern"), "left")
    return joined.withColumn(
        "quality",
        q.withField("base_failed", failed)
        .withField("p_good", F.col("_p_good"))
        .withField("kept", ~failed & (F.col("_p_good") >= threshold)),
    ).drop("_pattern", "_p_good")


def good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, with the columns of ``docs``."""
    kept = judged(docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text")), "_text")
    return kept.where(F.col("quality.kept")).select("_row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, verdict and posterior of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    q = judged(docs)
    return q.select("doc_id", *[f"quality.{c}" for c in (*STATS[:5], "base_failed", "kept", "p_good")])
