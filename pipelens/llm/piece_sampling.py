"""Sampled SentencePiece segmentations that decode to the exact text.

A text has many segmentations into pieces of a vocabulary. Forward filtering
sums the probability of all segmentations up to each place of the text,
backward sampling then draws pieces from the end. The draws are seeded by the
row's key, so a rerun, or another split into tasks, gives the same pieces.

The text is taken as bytes behind one added space. It is cut wherever no piece
holds the two neighbouring bytes: no piece can cross such a place, so the parts
are independent, and equal parts share their forward sums. A byte that is no
ordinary piece can stand alone with a very small probability, so any text can
be encoded.

Defined results: null and empty texts have no pieces and decode to an empty
text; rows with equal keys and texts get equal pieces; a null key is a key like
others.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from pipelens.llm.words import mix, span_hashes, text_bytes, text_slices

MODEL = "piece_bpe_32k.model"
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes whose lattice is worked out at once; each takes some hundred bytes of memory.
_LATTICE_BYTES = 1 << 17
#: Text encoded at once; equal parts of it share their lattice, so larger slices take less time.
_SLICE_BYTES = 1 << 21


class Vocabulary:
    """Pieces of a SentencePiece model as bytes, with log probabilities.

    A model made by merges scores its pieces by rank only; their probability is
    taken as proportional to 1 / (rank + 1). Other models' scores are log
    probabilities. ``sharpness`` multiplies the log probabilities: larger values
    prefer common and long pieces more.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        control = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        single = [model.is_byte(i) for i in ids]
        if sum(single) != 256:
            raise ValueError("the model needs a piece for every byte")
        self.text = [
            b"" if c else bytes([int(n[3:5], 16)]) if s else n.replace("▁", " ").encode()
            for n, c, s in zip(names, control, single, strict=True)
        ]
        score = np.array([model.get_score(i) for i in ids])
        plain = ~np.array(control) & ~np.array(single)
        if (score[plain] == np.round(score[plain])).all():
            score = np.where(plain, -np.log1p(np.maximum(-score, 0)), 0)
            score -= np.log(np.exp(score[plain]).sum())
        score = score * sharpness
        self.byte_score = float(score[plain].min() - 10)
        self.byte_piece = np.zeros(256, np.int64)
        for i in np.flatnonzero(single):
            self.byte_piece[self.text[i][0]] = i
        self.size = np.array([len(t) for t in self.text])
        self.start = np.concatenate([[0], np.cumsum(self.size)])
        self.bytes = np.frombuffer(b"".join(self.text), np.uint8)
        self.joined = np.zeros((256, 256), bool)
        self.spelled = np.zeros(256, bool)
        self.by_size = []
        self.longest = int(self.size.max())
        for size in np.unique(self.size[plain]):
            own = np.flatnonzero(plain & (self.size == size))
            spelled = self.bytes[self.start[own][:, None] + np.arange(size)]
            if size == 1:
                self.spelled[spelled[:, 0]] = True
            for k in range(size - 1):
                self.joined[spelled[:, k], spelled[:, k + 1]] = True
            key = np.zeros(len(own), np.uint64)
            for k in range(size):
                key = self.extend(key, spelled[:, k])
            order = np.argsort(key)
            likely = np.zeros(1 << 18, bool)
            likely[(key >> np.uint64(46)).astype(np.int64)] = True
            self.by_size.append((int(size), key[order], own[order], score[own[order]], likely))

    @staticmethod
    def extend(key: np.ndarray, byte: np.ndarray) -> np.ndarray:
        key = (key ^ byte.astype(np.uint64)) * np.uint64(0xFF51AFD7ED558CCD)
        return key ^ (key >> np.uint64(29))

    def lattice(self, data: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pieces that end at each place of the parts that ``end`` closes.

        Returns ``(first, chance, before, piece)``. The pieces that end with
        byte ``p`` lie from ``first[p]`` on, the longest first; ``chance`` is
        the summed probability up to each of them, 1 for the last; they start
        behind byte ``before``, which is -1 at the start of a part.
        """
        n = len(data)
        begin = np.append(0, end[:-1])
        local = np.arange(n) - np.repeat(begin, end - begin)
        left = np.repeat(end, end - begin) - np.arange(n)
        bare = np.flatnonzero(~self.spelled[data])
        starts, stops = [bare], [bare]
        pieces, scores = [self.byte_piece[data[bare]]], [np.full(len(bare), self.byte_score)]
        key, at, done = np.zeros(n, np.uint64), np.arange(n), 0
        for size, keys, ids, score, likely in self.by_size:
            go_on = left[at] >= size
            key, at = key[go_on], at[go_on]
            for k in range(done, size):
                key = self.extend(key, data[at + k])
            done = size
            maybe = np.flatnonzero(likely[(key >> np.uint64(46)).astype(np.int64)])
            found = np.minimum(np.searchsorted(keys, key[maybe]), len(keys) - 1)
            hit = keys[found] == key[maybe]
            first, found = at[maybe[hit]], found[hit]
            starts.append(first)
            stops.append(first + size - 1)
            pieces.append(ids[found])
            scores.append(score[found])
        start, stop, piece, score = map(np.concatenate, (starts, stops, pieces, scores))
        order = np.argsort((stop + 1) * (self.longest + 1) - (stop - start + 1))
        start, stop, piece, score = start[order], stop[order], piece[order], score[order]
        first = np.flatnonzero(np.append(True, stop[1:] != stop[:-1]))
        count = np.diff(np.append(first, len(stop)))
        before = np.where(local[start] == 0, n, start - 1)

        total = np.zeros(n + 1)  # over all segmentations that end with a byte; the last entry is the start of every part
        by_step = np.argsort(local.astype(np.uint16) if local.max() < 1 << 16 else local, kind="stable")
        steps = np.append(0, np.cumsum(np.bincount(local)))
        for a, b in zip(steps, steps[1:]):
            place = by_step[a:b]
            bounds = np.append(0, np.cumsum(count[place]))
            each = np.repeat(first[place] - bounds[:-1], count[place]) + np.arange(bounds[-1])
            total[place] = np.logaddexp.reduceat(score[each] + total[before[each]], bounds[:-1])
        chance = np.exp(score + total[before] - total[stop])
        for k in range(1, int(count.max())):
            more = first[count > k] + k
            chance[more] += chance[more - 1]
        chance[first + count - 1] = 1.0
        return first, chance, np.where(before == n, -1, before), piece

    def lattices(self, data: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """:meth:`lattice` of all parts, worked out for at most ``_LATTICE_BYTES`` at a time or for one part."""
        found, at, bytes_done, pieces_done = [], 0, 0, 0
        while at < len(end):
            to = max(at + 1, int(np.searchsorted(end, bytes_done + _LATTICE_BYTES, "right")))
            first, chance, before, piece = self.lattice(data[bytes_done : end[to - 1]], end[at:to] - bytes_done)
            before = np.where(before < 0, -1, before + bytes_done).astype(np.int32)
            found.append((first + pieces_done, chance, before, piece.astype(np.int32)))
            at, bytes_done, pieces_done = to, end[to - 1], pieces_done + len(piece)
        return tuple(map(np.concatenate, zip(*found)))

    def encode(self, column: pa.Array, keys: np.ndarray) -> pa.Array:
        """Sampled piece ids of each text; ``keys`` seed the rows."""
        data, offsets = text_bytes(column)
        some = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][some], ord(" "))
        offsets = offsets + np.append(0, np.cumsum(some))
        if not len(data):
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(column) + 1, np.int32)), pa.array([], pa.int32()))
        cut = np.append(True, ~self.joined[data[:-1], data[1:]])
        cut[offsets[:-1][some]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        row = np.searchsorted(offsets, start, "right") - 1
        code, distinct = pd.factorize(span_hashes(data, start, end))
        example = np.zeros(len(distinct), np.int64)
        example[code[::-1]] = np.arange(len(code))[::-1]
        size = (end - start)[example]
        close = np.cumsum(size)
        gather = np.repeat(start[example] - (close - size), size) + np.arange(close[-1])
        first, upto, before, piece = self.lattices(data[gather], close)

        seed = mix(mix(keys)[row] + (np.arange(len(start)) - np.searchsorted(row, row)).astype(np.uint64) * _STEP)
        part, place = np.arange(len(start)), close[code] - 1
        count, drawn = np.zeros(len(start), np.int64), []
        while len(part):
            seed = mix(seed + _STEP)
            chance = (seed >> np.uint64(12)).astype(np.float64) / 2.0**52
            pick = first[place]
            over = np.flatnonzero(upto[pick] <= chance)
            while len(over):
                pick[over] += 1
                over = over[upto[pick[over]] <= chance[over]]
            drawn.append((part, piece[pick]))
            count[part] += 1
            place = before[pick]
            more = place >= 0
            part, place, seed = part[more], place[more], seed[more]
        close = np.cumsum(count)
        ids = np.zeros(close[-1], np.int32)
        for k, (part, picked) in enumerate(drawn):
            ids[close[part] - 1 - k] = picked
        bounds = np.append(0, close)[np.searchsorted(start, offsets)]
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The texts of lists of piece ids; ids outside the vocabulary and null have no text."""
        n = np.asarray(lists.value_lengths().fill_null(0), np.int64)
        ids = np.asarray(lists.flatten().fill_null(0), np.int64)
        ids = np.where((ids >= 0) & (ids < len(self.size)), ids, 0)
        size = self.size[ids]
        close = np.cumsum(size)
        total = int(close[-1]) if len(close) else 0
        data = self.bytes[np.repeat(self.start[ids] - (close - size), size) + np.arange(total)].tobytes()
        bounds = np.append(0, close)[np.append(0, np.cumsum(n))].tolist()
        rows = [data[a + (data[a : a + 1] == b" ") : b] for a, b in zip(bounds, bounds[1:])]
        return pa.array([r.decode("utf-8", "replace") for r in rows], pa.string())


def model_path(folder: str | None = None) -> str:
    """The model in ``folder``, by default that named by the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def sampled_pieces(text: Column, key: Column, vocabulary: Vocabulary, seed: int = 0) -> Column:
    """Array of piece ids of ``text``, drawn anew for each ``key`` and ``seed``."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        parts, done = [], 0
        for part in text_slices(texts, _SLICE_BYTES):
            parts.append(vocabulary.encode(part, np.asarray(keys.slice(done, len(part)), np.int64).view(np.uint64)))
            done += len(part)
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text.cast("string"), F.xxhash64(key, F.lit(seed)))


def decoded(pieces: Column, vocabulary: Vocabulary) -> Column:
    """The text of an array of piece ids."""

    @F.arrow_udf(StringType())
    def decode(lists: pa.Array) -> pa.Array:
        step = 2_000
        parts = [vocabulary.decode(lists.slice(k, step)) for k in range(0, len(lists), step)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode(pieces)


def with_pieces(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with the columns ``pieces`` and ``n_pieces``, which replace any of these names."""
    docs = docs.withColumn("pieces", sampled_pieces(F.col(text), F.col(key), vocabulary))
    return docs.withColumn("n_pieces", F.size("pieces"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled pieces of every document and the text they decode to."""
    vocabulary = Vocabulary(model_path())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_pieces(docs, vocabulary).select("doc_id", "n_pieces", "pieces", decoded(F.col("pieces"), vocabulary).alias("text"))
