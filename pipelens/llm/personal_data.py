"""Personal data in texts: fixed patterns, and what a character tagger finds besides.

Emails, IP addresses, card and phone numbers in their usual form are found by
pattern and check digits. A bidirectional LSTM with CRF transitions, trained on
these labelled spans and on spaced or masked forms of them ("ann (at) mail .
org"), adds spans that the patterns miss. It reads overlapping windows, and
what several windows see of one span is put together; the
spans of all windows of a text are reconciled at once: the largest number of
characters in spans that do not overlap one another or a pattern's span.

An added span has to pass the checks of its kind once its spacing and masks are
undone. That takes an @ or four digits outside the patterns' spans, so only
windows with these are read.

Defined results: null and empty texts have no spans; repeated rows have equal
spans; without any span in the training sample nothing is added. Positions
count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from pipelens.llm.char_tagger import CharTagger, char_classes

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
#: Documents in the training sample, and windows taken from them at most.
SAMPLE_DOCS, SAMPLE_WINDOWS = 20_000, 6000

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBER = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: How a hidden form writes a dot or an @.
_HIDDEN = ((re.compile(r"\s*[\[(]\s*(?:at|@)\s*[\])]\s*|\s*@\s*", re.I), "@"), (re.compile(r"\s*[\[(]\s*(?:dot|\.)\s*[\])]\s*|\s*\.\s*", re.I), "."))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in text.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all spans in their usual form, in order."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            spans.append((start, 0, free))
        at = text.find("@", max(free, at + 1))
    for kind, pattern in _NUMBER.items():
        spans += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return sorted(spans)


def hidden_form(kind: int, text: str, rng: np.random.Generator) -> str:
    """The same data, written with other spacing or masks."""
    some = lambda *forms: forms[rng.integers(len(forms))]
    if kind < 2:
        text = text.replace("@", some("@", " @ ", "(at)", " (at) ", " [at] "))
        return text.replace(".", some(".", " . ", "(dot)", "[.]", " [dot] "))
    if kind == 2:
        return re.sub("[ -]?(?=(?:[0-9]{4})+$)", some("", " ", "-", ".", "_", " - "), re.sub("[^0-9]", "", text)).strip(" -._")
    return some("+", "00", "(+", "+ ") + text[1:]


def training_windows(texts: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows and tags around the spans of ``texts``, in their usual and in a hidden form, and windows without spans.

    Tag 0 is outside, ``1 + 2k`` starts a span of kind k, ``2 + 2k`` goes on.
    """
    rng = np.random.default_rng(seed)
    x, y = [], []
    for text in texts:
        spans = pattern_spans(text)
        whole = [s for k, s in enumerate(spans) if all(s[2] <= o[0] or s[0] >= o[2] for o in spans[:k] + spans[k + 1 :])]
        for start, kind, end in whole:
            for form in (text[start:end], *(hidden_form(kind, text[start:end], rng) for _ in range(3))):
                lead = int(rng.integers(0, max(1, WINDOW - len(form))))
                lead = min(lead, start)
                tail = text[end : min([end + WINDOW, *(o[0] for o in spans if o[0] >= end)])]
                head = text[max([start - lead, *(o[2] for o in spans if o[2] <= start)]) : start]
                tags = [0] * len(head) + [1 + 2 * kind] + [2 + 2 * kind] * (len(form) - 1) + [0] * len(tail)
                # a long span is also shown from its middle on, as a later window sees it
                for begin in (0, len(head) + len(form) // 2) if len(form) > STRIDE else (0,):
                    x.append(_padded(char_classes((head + form + tail)[begin:])))
                    y.append(_padded(np.array(tags[begin:])))
        wide = [(max(0, o[0] - WINDOW + 1), 0, min(len(text), o[2] + WINDOW)) for o in spans]
        free = [m.start() for m in re.finditer("[0-9@]", _blanked(text, wide))]
        for at in [*free[:2], *([int(rng.integers(len(text)))] if text and not spans else [])]:
            begin = max(0, at - int(rng.integers(WINDOW)))
            x.append(_padded(char_classes(text[begin : begin + WINDOW])))
            y.append(np.zeros(WINDOW, np.int64))
    return (np.stack(x), np.stack(y)) if x else (np.zeros((0, WINDOW), np.int64),) * 2


def _blanked(text: str, spans: list[tuple]) -> str:
    """``text`` with spaces in place of the spans."""
    left = list(text) if spans else text
    for start, _, end in spans:
        left[start:end] = " " * (end - start)
    return "".join(left)


@F.arrow_udf(ArrayType(StringType()))
def contexts(text: pa.Array) -> pa.Array:
    """The surroundings of each span found by pattern, and of the first other digit."""
    out = []
    for t in text.to_pylist():
        t = t or ""
        spans = pattern_spans(t)
        other = re.search("[0-9]", _blanked(t, spans))
        other = other.start() if other else 0
        out.append([t[max(0, a - 2 * WINDOW) : b + 2 * WINDOW] for a, _, b in [*spans, (other, 0, other)]])
    return pa.array(out, pa.list_(pa.string()))


def _padded(values: np.ndarray) -> np.ndarray:
    return np.pad(values[:WINDOW], (0, max(0, WINDOW - len(values))))


def train(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> CharTagger | None:
    """A tagger trained on the documents with the smallest id hashes; None if they hold no span."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("text"))
    ids = texts.select("id").where("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCS)
    rows = texts.join(F.broadcast(ids), "id").select(F.explode(contexts("text")).alias("part"))
    parts = [r[0] for r in rows.orderBy(F.xxhash64("part"), "part").limit(SAMPLE_WINDOWS).collect()]
    x, y = training_windows(parts)
    return CharTagger(1 + 2 * len(KINDS)).fit(x, y) if y.any() else None


def _plain(kind: int, text: str) -> str:
    for pattern, mark in _HIDDEN[kind == 1 :] if kind < 2 else ():
        text = pattern.sub(mark, text)
    return text


def _passes(kind: int, text: str) -> bool:
    """Whether a tagged text is data of its kind once spacing and masks are undone."""
    text = _plain(kind, text)
    if kind == 0:
        local, _, domain = text.partition("@")
        return bool(re.fullmatch(r"[A-Za-z0-9._%+-]+", local) and re.fullmatch(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", domain))
    if kind == 1:
        return bool(re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", text)) and _valid("ip", text)
    if kind == 2:
        return bool(re.fullmatch(r"[0-9]{4}(( - |[ ._-])[0-9]{2,7}){2,4}", text)) and _valid("card", text)
    return bool(re.fullmatch(r"(\(?\+ ?|00)[1-9][0-9 ().-]*[0-9]", text)) and _valid("phone", text)


def added_spans(texts: list[str], known: list[list[tuple]], tagger: CharTagger) -> list[list[tuple[int, int, int]]]:
    """Spans of the tagger for each text that do not overlap the ``known`` ones.

    A span that the edge of a window cuts is followed into the next windows, so its length has no limit.
    """
    left = [_blanked(text, spans) for text, spans in zip(texts, known, strict=True)]
    todo = []
    for k, text in enumerate(left):
        starts = {max(0, (m.start() // STRIDE - 1) * STRIDE) + s for m in re.finditer(r"@|[(\[]\s*at\s*[)\]]|[0-9]", text) for s in (0, STRIDE)}
        for start in sorted(starts):
            part = text[start : start + WINDOW]
            if "@" in part or len(re.findall("[0-9]", part)) >= 4 or re.search(r"[(\[]\s*at\s*[)\]]", part):
                todo.append((k, start))
    pieces: list[list] = [[] for _ in texts]
    read = set(todo)
    while todo:
        cut = set()
        for at in range(0, len(todo), 512):
            part = todo[at : at + 512]
            tags = tagger.decode(np.stack([_padded(char_classes(left[k][start : start + WINDOW])) for k, start in part]))
            for (k, start), row in zip(part, tags, strict=True):
                for first, kind, last, opens in _tagged(row):
                    pieces[k].append((start + first, kind, min(start + last, len(left[k])), opens))
                    if last == WINDOW and start + WINDOW < len(left[k]):
                        cut.add((k, start + STRIDE))
                    if not opens and start:
                        cut.add((k, start - STRIDE))
        todo = sorted(cut - read)
        read |= cut
    return [_reconciled(_whole_spans(text, found), spans) for text, found, spans in zip(texts, pieces, known, strict=True)]


def _tagged(tags: np.ndarray) -> Iterator[tuple[int, int, int, bool]]:
    """(first, kind, end, whether it begins here) of each span in the tags of a window."""
    for first in np.flatnonzero((tags % 2 == 1) | ((tags > 0) & (np.arange(len(tags)) == 0))).tolist():
        kind = (int(tags[first]) - 1) // 2
        last = first + 1
        while last < len(tags) and tags[last] == 2 + 2 * kind:
            last += 1
        yield first, kind, last, bool(tags[first] % 2)


def _whole_spans(text: str, pieces: list[tuple[int, int, int, bool]]) -> set[tuple[int, int, int]]:
    """The pieces that begin a span, and the chains of overlapping pieces of one kind, as far as they pass the checks of their kind."""
    spans, chain = {piece[:3] for piece in pieces if piece[3]}, {}
    for start, kind, end, opens in sorted(pieces):
        begin, reach = chain.get(kind, (0, 0))
        if start < reach:
            chain[kind] = begin, max(reach, end)
        elif opens:
            spans.add((begin, kind, reach))
            chain[kind] = start, end
    spans |= {(begin, kind, reach) for kind, (begin, reach) in chain.items()}
    found = set()
    for start, kind, end in spans:
        part = text[start:end]
        begin, end = end - len(part.lstrip()), start + len(part.rstrip())
        if end > begin and _passes(kind, text[begin:end]):
            found.add((begin, kind, end))
    return found


def _reconciled(spans: set[tuple], known: list[tuple]) -> list[tuple[int, int, int]]:
    """The spans without overlaps that cover most characters."""
    begins, ends = sorted(o[0] for o in known), sorted(o[2] for o in known)
    # no known span overlaps if as many begin before the end as end by the start
    free = [s for s in spans if bisect_left(begins, s[2]) == bisect_right(ends, s[0])]
    free.sort(key=lambda s: (s[2], s))
    ends = [s[2] for s in free]
    total, before = [0], []
    for k, (start, _, end) in enumerate(free):
        before.append(bisect_right(ends, start, hi=k))
        total.append(max(total[k], total[before[k]] + end - start))
    chosen, k = [], len(free)
    while k:
        if total[k] == total[k - 1]:
            k -= 1
        else:
            chosen.append(free[k - 1])
            k = before[k - 1]
    return chosen[::-1]


_SPANS = ArrayType(StructType([
    StructField("start", IntegerType()), StructField("kind", StringType()), StructField("end", IntegerType()), StructField("base", BooleanType()),
]))


def _found_spans(column: pa.Array, tagger: CharTagger | None) -> Iterator[tuple[str, list[tuple[int, int, int, bool]]]]:
    """Each text, null as empty, with its spans in order: start, kind, end and whether a pattern found it."""
    for at in range(0, len(column), 500):
        texts = [t or "" for t in column.slice(at, 500).to_pylist()]
        known = [pattern_spans(t) for t in texts]
        more = added_spans(texts, known, tagger) if tagger else [[]] * len(texts)
        for text, base, added in zip(texts, known, more, strict=True):
            yield text, sorted([(*s, True) for s in base] + [(*s, False) for s in added])


def personal_spans(text: Column, tagger: CharTagger | None) -> Column:
    """Array of the spans in ``text``, in order; ``base`` marks those found by pattern."""

    @F.arrow_udf(_SPANS)
    def find(column: pa.Array) -> pa.Array:
        out = [
            [{"start": s, "kind": KINDS[k], "end": e, "base": b} for s, k, e, b in spans]
            for _, spans in _found_spans(column, tagger)
        ]
        fields = [("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("base", pa.bool_())]
        return pa.array(out, pa.list_(pa.struct(fields)))

    return find(text.cast("string"))


def masked(text: Column, tagger: CharTagger | None) -> Column:
    """``text`` with the name of its kind in place of each span; overlapping spans become one, null stays null.

    Spans are found and masked in one pass, so a task needs one Python worker.
    """

    @F.arrow_udf(StringType())
    def mask(column: pa.Array) -> pa.Array:
        out = []
        for given, (t, spans) in zip(column, _found_spans(column, tagger), strict=True):
            parts, at = [], 0
            for start, kind, end, _ in spans:
                if start >= at:
                    parts += [t[at:start], f"[{KINDS[kind].upper()}]"]
                at = max(at, end)
            out.append("".join([*parts, t[at:]]) if given.is_valid else None)
        return pa.array(out, pa.string())

    return mask(text.cast("string"))


def without_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` masked."""
    return docs.withColumn(text, masked(F.col(text), train(docs, id_col, text)))


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the patterns' spans, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text"), train(docs)).alias("found"))
    base = F.filter("found", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
