"""Flatten a JSON document into its leaves.

Leaves are scalars, nulls, empty arrays and empty objects. A leaf's path joins
object keys with ``.`` and array indexes as ``[i]`` (``processorsList[0].order``).
Each leaf carries its compact JSON text and a comparison key under which
numbers compare by value (``2`` equals ``2.0``). Spark's VARIANT cannot give
back a number's original text, which the diff shows, hence the helper. The
leaves of a document take many times its size in Python, so they come from a
plain UDF, whose workers hold 100 documents at once.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAF = T.ArrayType(
    T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("cmp", T.StringType()),
    ])
)


def _compact(x):
    if isinstance(x, _Number):
        exact = re.fullmatch("-?[0-9]+", x.text) or not math.isfinite(x)
        return x.text if exact else repr(float(x))
    return _encodable(json.dumps(x, ensure_ascii=False, separators=(",", ":")))


def _encodable(text):
    """``text`` with halves of surrogate pairs, which no encoding can hold, as ``\\uXXXX``."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def _cmp(x):
    if isinstance(x, bool) or x is None:
        return _compact(x)
    if isinstance(x, _Number):
        return "n:" + _value(x.text)
    return _compact(x)


class _Number(float):
    """A JSON number that remembers its text."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _value(text):
    """One text for all spellings of a number's exact value, whatever its length and exponent."""
    sign, whole, part, exponent = re.fullmatch(r"(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?", text).groups("")
    digits = (whole + part).lstrip("0")
    short = digits.rstrip("0")
    return f"{sign}{short}e{_whole(exponent) + len(digits) - len(short) - len(part):x}" if short else "0"


def _whole(text):
    """``int(text)`` for texts longer than Python converts at once; no text is 0."""
    total = 0
    for at in range(0, len(digits := text.lstrip("+-")), 4000):
        total = total * 10 ** len(digits[at : at + 4000]) + int(digits[at : at + 4000])
    return -total if text.startswith("-") else total


def _canonical(text):
    if text is None:
        return None
    try:
        return json.dumps(_keyed(json.loads(text, parse_int=_Number, parse_float=_Number)), sort_keys=True)
    except ValueError:
        return None


def _keyed(x):
    if isinstance(x, dict):
        return {k: _keyed(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_keyed(v) for v in x]
    return [_value(x.text), "number"] if isinstance(x, _Number) else [x]


@F.pandas_udf(T.StringType())
def json_digest(bodies: pd.Series) -> pd.Series:
    """A digest that two JSON texts share exactly when they are equal as values; NULL for invalid text."""
    texts = (_canonical(b) for b in bodies)
    return pd.Series([t and hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in texts], dtype=object)


def leaves(doc, prefix=""):
    """``(path, compact_text, comparison_key)`` for every leaf of a parsed JSON value."""
    out = []
    stack = [(prefix, doc)]
    while stack:
        path, x = stack.pop()
        if isinstance(x, dict) and x:
            for k in reversed(list(x)):
                stack.append((f"{path}.{k}" if path else k, x[k]))
        elif isinstance(x, list) and x:
            for i in range(len(x) - 1, -1, -1):
                stack.append((f"{path}[{i}]", x[i]))
        else:
            out.append((path, _compact(x), _cmp(x)))
    return out


def _flatten(text):
    if text is None:
        return None
    try:
        doc = json.loads(text, parse_int=_Number, parse_float=_Number)
    except ValueError:
        return None
    return [{"path": _encodable(p), "value": v, "cmp": c} for p, v, c in leaves(doc)]


#: :func:`leaves` of a JSON text; NULL for invalid text.
json_leaves = F.udf(_flatten, LEAF, useArrow=False)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
