"""Nearest vectors, spelling variants and ranked search against plain versions on small rows.

All words, texts and vectors here are made up for the tests.
"""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pipelens.llm import nearest_vectors, ranked_search, spelling_variants
from pipelens.llm.ranked_search import Shard


def nearest_plainly(rows, k, asked):
    rows = {i: np.array(v, float) for i, v in rows}
    return {
        q: sorted(((-(rows[q] * v).sum(), i) for i, v in rows.items() if i != q))[:k]
        for q in rows if asked(q)
    }


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
    keys = nearest_vectors.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert set(steps) == {1}


def vector_rows(seed=3):
    """40 clusters of vectors, each direction with its own length, one vector repeated 60 times."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.2 * rng.normal(size=16)).round(3).tolist()) for i in range(2000)]
    return rows + [(2000 + i, rows[0][1]) for i in range(60)]


ODD_VECTORS = [
    (9000, None), (9020, []), (9040, [0.0] * 16), (9060, [1.0] * 15), (9080, [None] + [1.0] * 15),
    (9100, [float("nan")] + [1.0] * 15), (9120, [float("inf")] + [1.0] * 15), (None, [1.0] * 16),
]
VECTORS = "vec_id long, embedding array<double>, id long, name string"


@pytest.mark.parametrize("block_rows", [10, 128])
def test_nearest_vectors_reach_the_recall(spark, block_rows):
    rows = vector_rows()
    table = spark.createDataFrame([(*r, None, "x") for r in rows + ODD_VECTORS], VECTORS).repartition(5)
    found = nearest_vectors.nearest(table, F.col("vec_id") % 20 == 0, k=20, block_rows=block_rows).collect()
    expected = nearest_plainly(rows, 20, lambda i: i % 20 == 0)
    vectors = {i: np.array(v) for i, v in rows}
    answers = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        assert r.score == pytest.approx((vectors[r.query_id] * vectors[r.id]).sum(), abs=1e-12)
        answers.setdefault(r.query_id, []).append((-r.score, r.id))
        assert r.rank == len(answers[r.query_id])
    assert set(answers) == set(expected)
    hits = 0
    for query, best in answers.items():
        assert len({i for _, i in best}) == 20 and best == sorted(best) and query not in {i for _, i in best}
        hits += len({i for _, i in best} & {i for _, i in expected[query]})
    assert hits >= 0.9 * 20 * len(expected)


def test_few_vectors_are_all_compared(spark):
    rows = vector_rows()[:15] + [(100, vector_rows()[0][1])]
    table = spark.createDataFrame([(*r, None, "x") for r in rows + rows[:3] + ODD_VECTORS], VECTORS)
    found = nearest_vectors.nearest(table, F.col("vec_id") % 5 == 0, k=20).collect()
    expected = nearest_plainly(rows, 20, lambda i: i % 5 == 0)
    ids = {q: [r.id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in expected}
    assert ids == {q: [i for _, i in best] for q, best in expected.items()}
    assert nearest_vectors.nearest(table.where("false"), F.lit(True)).collect() == []
    assert nearest_vectors.nearest(table.where("vec_id = 1"), F.lit(True)).collect() == []


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def variants_plainly(counts, shortest, least, ratio):
    known = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    beside = {w: [o for o in known if o != w and near(w, o)] for w in known}
    forms = {}
    for w, others in beside.items():
        best = min(others, key=lambda o: (-known[o], o), default=None)
        forms[w] = best if best and known[best] >= ratio * known[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {(w, forms[w], root(w), known[w], len(beside[w]), known.get(forms[w])) for w in known}


@pytest.mark.parametrize("filter_bytes", [spelling_variants.FILTER_BYTES, 300])
def test_spelling_variants_equal_brute_force(spark, filter_bytes):
    rng = random.Random(5)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choice("abÀÿé") for _ in range(rng.randrange(5, 9)))
        counts[word] += rng.choice([200, 1000])
        for _ in range(6):
            at = rng.randrange(len(word))
            other = word[:at] + rng.choice(["", "a", "é", word[at] + "b"]) + word[at + 1 :]
            counts[other] += rng.choice([3, 5, 30, 40])
    counts |= {"x" * 5000: 9, "x" * 4999 + "y": 50, "x" * 4999: 7, "lonely": 5, "rarest": 4, "short": 99}
    table = spark.createDataFrame([(w, n, "n") for w, n in counts.items()] + [(None, 9, "n")], "word string, k int, n string")
    words = table.select(F.explode(F.array_repeat("word", F.col("k"))).alias("word"), "n")
    found = spelling_variants.spelling_variants(words, filter_bytes=filter_bytes).collect()
    assert len(found) == len({r.word for r in found})
    assert {tuple(r) for r in found} == variants_plainly(counts, 6, 5, 5)


def test_words_of_texts_and_empty_vocabularies(spark):
    docs = spark.createDataFrame([(1, "Ärger ÄRGER don't"), (2, None), (3, "")], "doc_id long, text string")
    assert {tuple(r) for r in spelling_variants.document_words(docs).collect()} == {(1, "Ärger"), (1, "don"), (1, "t")}
    assert spelling_variants.spelling_variants(docs.select(F.lit("seldom").alias("word"))).collect() == []
    assert spelling_variants.spelling_variants(docs.where("false").select(F.lit("seldom").alias("word"))).collect() == []


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ranked_plainly(docs, queries, k):
    terms = [(i, Counter(t.translate(FOLD) for t in TERM.findall(text or ""))) for i, text in docs]
    held = [(i, c) for i, c in terms if c]
    n_docs, n_words = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    asked = {}
    for q, text in queries:
        asked.setdefault(q, set()).update(t.translate(FOLD) for t in TERM.findall(text or ""))
    rows = set()
    for q, wanted in asked.items():
        scores = []
        for i, c in held:
            length = 10 + 90 * sum(c.values()) * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * length))
                for t in wanted if c[t]
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return rows


def test_ranked_search_equals_brute_force(spark):
    rng = random.Random(2)
    rare = [f"w{k}" for k in range(300)]
    common = ["the", "of", "é", "日本"]
    line = lambda n: " ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n))
    docs = [(k, line(rng.randrange(1, 60))) for k in range(900)]
    docs += [(900 + k, docs[5][1]) for k in range(30)]
    docs += [(1000, None), (1001, ""), (1002, "!?"), (1003, line(100_000)), (None, line(20)), (1004, "The THE_the W5")]
    queries = [(f"q{k}", line(rng.randrange(1, 12))) for k in range(40)]
    queries += [("none", None), ("empty", ""), ("unknown", "zzz"), ("copy", docs[5][1]), ("twice", "w1"), ("twice", "w2 The"), (None, "w3")]
    docs_table = spark.createDataFrame([(i, t, 1, "n") for i, t in docs], "doc_id long, text string, n int, terms string").repartition(4)
    items = spark.createDataFrame(queries, "item_id string, text string")
    found = ranked_search.ranked(docs_table, items).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == ranked_plainly(docs, queries, 10)
    assert ranked_search.ranked(docs_table.where("false"), items).collect() == []
    assert ranked_search.ranked(docs_table, items.where("false")).collect() == []


def test_blocks_left_out_hold_no_better_document():
    rng = np.random.default_rng(4)
    docs, terms = 5000, 30
    scores = rng.integers(1, 1000, (docs, terms)) * (rng.random((docs, terms)) < np.geomspace(0.001, 0.9, terms))
    ids = rng.permutation(docs)
    doc, term = np.nonzero(scores)
    shard = Shard(ids, doc, term, scores[doc, term], terms)
    assert shard.long.any() and not shard.long.all()
    nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    for _ in range(50):
        asked = rng.choice(terms, rng.integers(1, 8), replace=False)
        total = scores[:, asked].sum(axis=1)
        order = [i for i in np.lexsort((ids, -total)) if total[i] > 0][:10]
        score, found = shard.search(asked, 10, nothing)
        assert list(score) == list(total[order]) and list(found) == list(ids[order])
