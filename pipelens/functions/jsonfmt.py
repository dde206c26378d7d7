"""Re-serialise config documents with a fixed, readable layout.

Spark has no built-in that writes JSON with a 4-space indent while keeping key
order, nulls and the textual form of numbers (``to_json`` drops nulls and a
variant round trip sorts keys and turns ``2.0`` into ``2``), so this is the one
place where the export runs Python. It is a plain UDF: a worker then holds 100
documents at once, not an Arrow batch of thousands, each in several copies.

Layout: one member or element per line, ``": "`` after keys, ``","`` at line
ends, ``[]`` and ``{}`` for empty containers, non-ASCII escaped as lower-case
``\\uXXXX`` (surrogate pairs beyond U+FFFF), no trailing newline. Integers keep
their digits; other numbers take the shortest text that reads back to the
same double, or keep their text when no double holds them. A body that is not exactly one JSON value, or whose objects repeat
a key, gives NULL.
"""

from __future__ import annotations

import json
import math
import re
import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Invalid(ValueError):
    pass


def _unique_keys(pairs):
    obj = dict(pairs)
    if len(obj) != len(pairs):
        raise _Invalid("repeated key")
    return obj


def _no_constants(name):
    raise _Invalid(f"not JSON: {name}")


def parse_strict(text, **numbers):
    """Parse exactly one JSON value; raise ``ValueError`` on repeated keys or NaN/Infinity."""
    return json.loads(text, object_pairs_hook=_unique_keys, parse_constant=_no_constants, **numbers)


#: Marks a number whose text Python would change; random, so no document holds it.
_KEEP = uuid.uuid4().hex


#: Python refuses to convert longer integers.
_DIGITS = 4000


def _integer(text):
    return f"{_KEEP}{text}" if text == "-0" or len(text) > _DIGITS else int(text)


def _real(text):
    return float(text) if math.isfinite(float(text)) else f"{_KEEP}{text}"


def format_document(text):
    """The 4-space layout of ``text``, or None when it is not a single valid JSON value."""
    if text is None:
        return None
    try:
        doc = parse_strict(text, parse_int=_integer, parse_float=_real)
        return re.sub(f'"{_KEEP}([^"]*)"', r"\1", json.dumps(doc, indent=4, ensure_ascii=True))
    except (ValueError, TypeError, RecursionError):
        return None


format_config_json = F.udf(format_document, T.StringType(), useArrow=False)


# Ship this module's code with the UDF so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
