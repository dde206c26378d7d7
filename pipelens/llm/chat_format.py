r"""Conversations as one text each, in a form that reads back exactly.

Grammar of a formatted conversation, turn after turn without anything between:

    user turn       [INST] text [/INST]
    assistant turn  text</s>
    other turn      [ROLE name] text [/ROLE]

How a turn begins tells its kind, and its first closing mark ends it, so the
turns of a conversation are those of its parts: what is read turn by turn equals
what is read from the whole text.

A text can itself hold such marks. Each rendered turn is parsed again; while
the parser does not return the source turn, all marks in its text get one more
backslash behind their first character, and the parser takes one away. Texts
without marks stay as they are.

Turns are formatted row by row. Reading back streams over the sorted turns of a
conversation and holds one turn at a time, so its length does not matter.

Defined results: null roles and texts are empty; turns with equal numbers are
ordered by role and text, null numbers first; a null conversation id is an id
like others.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_MARK = re.compile(r"(?<=[\[<])(\\*)(?=/?INST\]|ROLE |/ROLE\]|/s>)")
_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|\[ROLE (?P<role>[^\]]*)\] (?P<other>.*?) \[/ROLE\]|(?!\[INST\] |\[ROLE )(?P<assistant>.*?)</s>", re.S
)


def _name(role: str) -> str:
    return re.sub(r"[%\]]", lambda m: f"%{ord(m[0]):02X}", role)


def parse(text: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of a formatted text, which has to consist of whole turns."""
    at = 0
    while at < len(text):
        turn = _TURN.match(text, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        at = turn.end()
        kind = turn.lastgroup
        role = re.sub("%(5D|25)", lambda m: chr(int(m[1], 16)), turn["role"]) if kind == "other" else kind
        yield role, _MARK.sub(lambda m: m[1][1:], turn[kind])


def render(role: str, text: str) -> str:
    """One formatted turn that parses to exactly this role and text."""
    form = {"user": "[INST] {} [/INST]", "assistant": "{}</s>"}.get(role)
    head, tail = form.split("{}") if form else (f"[ROLE {_name(role)}] ", " [/ROLE]")
    escaped = text
    for _ in range(3):
        turn = head + escaped + tail
        try:
            if list(parse(turn)) == [(role, text)]:
                return turn
        except ValueError:
            pass
        escaped = _MARK.sub(lambda m: m[1] + "\\", escaped)
    raise AssertionError("escaped text has to parse")


@F.arrow_udf(StringType())
def rendered(role: pa.Array, text: pa.Array) -> pa.Array:
    """Each turn in the form of the grammar."""
    return pa.array([render(r or "", t or "") for r, t in zip(role.to_pylist(), text.to_pylist(), strict=True)], pa.string())


def formatted_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with the column ``formatted``; in order, they make up the conversation."""
    return turns.withColumn("formatted", rendered(F.col("role").cast("string"), F.col("text").cast("string")))


class _Digest:
    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, formatted: str) -> None:
        self.chars += len(formatted)
        for role, text in parse(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
            if role == "assistant":
                self.loss_chars += len(text)
                self.loss.update(text.encode())

    def row(self, conv_id: int | None) -> tuple:
        return conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [c.split(" ")[0] for c in _DIGESTS.split(", ")]
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)
    current, state = None, None
    for batch in batches:
        rows = []
        for conv_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if state is None or conv_id != current:
                if state is not None:
                    rows.append(state.row(current))
                current, state = conv_id, _Digest()
            state.add(text)
        yield batch_of(rows)
    if state is not None:
        yield batch_of([state.row(current)])


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns, loss text (all assistant texts) and length of each conversation, parsed from its formatted turns."""
    key = F.col("conv_id").cast("long")
    ordered = formatted.select(key.alias("conv_id"), "turn", "role", "text", "formatted").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "formatted").mapInArrow(_digests, _DIGESTS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations in ``turns`` and read them back."""
    return read_back(formatted_turns(turns))
