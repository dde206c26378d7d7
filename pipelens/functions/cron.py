"""Cron field arithmetic as Spark column expressions.

A field is ``*``, a number, a range ``a-b``, a step ``*/s`` or ``a-b/s``, or a
comma list of those. :func:`field_values` gives the distinct values a field
matches within ``[lo, hi]``, or NULL when any part is malformed or out of
range. Everything is a higher-order function over arrays, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ITEM = r"^(\*|[0-9]+|[0-9]+-[0-9]+)(/[0-9]+)?$"


def _bounds(item: Column, lo: int, hi: int):
    base = F.split_part(item, F.lit("/"), F.lit(1))
    star = base == F.lit("*")
    start = F.when(star, F.lit(lo)).otherwise(F.split_part(base, F.lit("-"), F.lit(1)).try_cast("int"))
    end = F.when(star, F.lit(hi)).when(base.contains("-"), F.split_part(base, F.lit("-"), F.lit(2)).try_cast("int")).otherwise(start)
    step = F.when(item.contains("/"), F.split_part(item, F.lit("/"), F.lit(2)).try_cast("int")).otherwise(F.lit(1))
    return base, start, end, step


def _valid(item: Column, lo: int, hi: int) -> Column:
    base, start, end, step = _bounds(item, lo, hi)
    plain_number_step = item.contains("/") & ~base.contains("-") & (base != F.lit("*"))
    return (
        item.rlike(_ITEM)
        & ~plain_number_step
        & (start >= lo) & (end <= hi) & (start <= end) & (step >= 1)
    )


def field_values(field, lo: int, hi: int) -> Column:
    """Sorted distinct values matched by cron ``field`` in ``[lo, hi]``; NULL if the field is invalid."""
    f = F.col(field) if isinstance(field, str) else field
    items = F.split(f, ",")
    ok = F.forall(items, lambda x: F.coalesce(_valid(x, lo, hi), F.lit(False)))

    def expand(x):
        _, start, end, step = _bounds(x, lo, hi)
        return F.sequence(start, end, step)

    values = F.array_sort(F.array_distinct(F.flatten(F.transform(items, expand))))
    return F.when(f.isNotNull() & ok, values)


def runs_per_day(minute, hour, day_of_month, month, day_of_week) -> Column:
    """Times a day a schedule fires when day, month and weekday are all '*'; NULL otherwise or if invalid."""
    every_day = (F.col(day_of_month) == "*") & (F.col(month) == "*") & (F.col(day_of_week) == "*")
    n = F.size(field_values(minute, 0, 59)) * F.size(field_values(hour, 0, 23))
    return F.when(every_day, n).cast("int")
