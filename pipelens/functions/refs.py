"""Column expressions over dataset references and table names.

A dataset reference is JSON text such as
``{"qualifiedName": "fin_dm.fact_x", "guid": "...", "type": "hive_table"}``.
Key order and extra keys vary; some references are truncated or empty text.
All expressions here are built-in Spark functions, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipelens.functions.jsonpath import parse


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ref_name(ref) -> Column:
    """``qualifiedName`` of a reference as text; NULL for malformed text, non-objects or a missing key."""
    return F.try_variant_get(parse(_col(ref)), "$.qualifiedName", "string")


def is_good_ref(ref) -> Column:
    """True when the reference parses as a JSON object whose ``qualifiedName`` is a non-null string."""
    v = parse(_col(ref))
    name_type = F.schema_of_variant(F.variant_get(v, "$.qualifiedName", "variant"))
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & (name_type == F.lit("STRING")), F.lit(False))


def first_ref_name(refs) -> Column:
    """Name of the first reference of an array; NULL for a NULL or empty array (never an error)."""
    return ref_name(F.get(_col(refs), 0))


def namespace(name) -> Column:
    """Lower-cased text before the first '.', or the whole lower-cased name when it has no dot."""
    return F.lower(F.split_part(_col(name), F.lit("."), F.lit(1)))


def matches_any(value: Column, like_patterns) -> Column:
    """True when ``value`` matches one of the SQL LIKE patterns ('_' is a one-character wildcard)."""
    cond = F.lit(False)
    for p in like_patterns:
        cond = cond | value.like(p)
    return cond
