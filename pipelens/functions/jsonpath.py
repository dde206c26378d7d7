"""Typed reads of fields of a parsed JSON document (a VARIANT column).

Each getter returns NULL when the path is missing, holds JSON null or holds a
value of another JSON type (a string ``"true"`` is not a boolean), so a
drifting document never fails a query and never yields a silently cast value.
All of it is built-in Spark, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$"
_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"


#: Closes the array that parse() puts around a text.
_END = "end of the document"


def parse(body) -> Column:
    """The document as a VARIANT, or NULL when the text is not exactly one JSON value.

    Spark's parser stops after the first value. Inside an array that ends with
    a known element, anything behind the first value either is an error or
    moves that element.
    """
    text = F.col(body) if isinstance(body, str) else body
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    alone = (F.try_variant_get(whole, "$[1]", "string") == _END) & F.variant_get(whole, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(whole, "$[0]", "variant"))


def node(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant") if path != "$" else v


def kind(v: Column, path: str = "$") -> Column:
    """JSON type name of the value at ``path`` (``STRING``, ``BOOLEAN``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(node(v, path))


def get_string(v: Column, path: str) -> Column:
    x = node(v, path)
    return F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string"))


def get_boolean(v: Column, path: str) -> Column:
    x = node(v, path)
    return F.when(F.schema_of_variant(x) == "BOOLEAN", F.variant_get(x, "$", "boolean"))


def get_long(v: Column, path: str) -> Column:
    x = node(v, path)
    return F.when(F.schema_of_variant(x).rlike(_INTEGRAL), F.try_variant_get(x, "$", "bigint"))


def get_double(v: Column, path: str) -> Column:
    x = node(v, path)
    return F.when(F.schema_of_variant(x).rlike(_NUMERIC), F.try_variant_get(x, "$", "double"))


def get_array(v: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``, or NULL when it is not an array."""
    x = node(v, path)
    return F.when(F.schema_of_variant(x).startswith("ARRAY"), F.try_variant_get(x, "$", "array<variant>"))


def get_instant(v: Column, path: str) -> Column:
    """An ISO-8601 UTC text field as a timestamp; NULL when missing or unreadable."""
    return F.try_to_timestamp(get_string(v, path))
