"""Pick the latest row per key.

Implemented as a ``max_by`` hash aggregate rather than a window: partial
aggregation keeps only one candidate per key and task before the shuffle, so a
key that holds a large share of all rows (a constantly polled pipeline) costs
one row per task in the exchange instead of all of its rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipelens.storage import Scratch


def latest_by(df: DataFrame, keys, order, columns=None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple, with ``columns`` (default all)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    columns = [c for c in (columns or df.columns) if c not in keys]
    picked = F.max_by(F.struct(*columns), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_row")[c].alias(c) for c in columns])


def earliest_by(df: DataFrame, keys, order, columns=None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    columns = [c for c in (columns or df.columns) if c not in keys]
    picked = F.min_by(F.struct(*columns), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_row")[c].alias(c) for c in columns])


#: Rows of a file whose choice one bitmap of 4 KB holds.
BITMAP_ROWS = 8 * 4096
#: Most bitmaps that one broadcast holds: 256 MB, for two billion rows.
BITMAPS_AT_ONCE = 1 << 16


def with_place(df: DataFrame) -> DataFrame | None:
    """``df`` with the file (``_file``) and position (``_row``) of each row, or None if it does not read Parquet files directly."""
    try:
        return df.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    except AnalysisException:
        return None


def rows_at(placed: DataFrame, places: DataFrame, bitmaps_at_once: int = BITMAPS_AT_ONCE) -> DataFrame:
    """The rows of ``placed`` (see :func:`with_place`) whose ``(_file, _row)`` is in ``places``.

    The places are written as bitmaps of row numbers per file, one bit for each
    row of the table, which the scan looks up; so no row of ``placed`` is
    shuffled. Tables beyond ``bitmaps_at_once`` are scanned in groups of files.
    """
    chunk, bit = F.floor(F.col("_row") / BITMAP_ROWS).alias("_chunk"), F.col("_row") % BITMAP_ROWS
    chosen = places.groupBy("_file", chunk).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    chosen = Scratch(placed.sparkSession, "rows-at").table(chosen, "chosen")
    groups = max(1, -(-chosen.count() // bitmaps_at_once))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")

    def fetched(group: int) -> DataFrame:
        own = F.pmod(F.xxhash64("_file"), F.lit(groups)) == group
        found = placed.where(own).withColumn("_chunk", chunk).join(F.broadcast(chosen.where(own)), ["_file", "_chunk"])
        return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*placed.columns)

    return reduce(DataFrame.union, map(fetched, range(groups)))


def latest_rows(df: DataFrame, keys, order, row_id: str, earliest: bool = False, bitmaps_at_once: int = BITMAPS_AT_ONCE) -> DataFrame:
    """Like :func:`latest_by` (or :func:`earliest_by`), for tables with wide columns and a content row id.

    The winners are chosen from the narrow columns and the place of each row
    (file and position), so a winner is one stored row even among exact copies.
    :func:`rows_at` then fetches the wide columns, which are neither sorted nor
    shuffled, however many keys there are. A frame that does not read files directly (a join's result, a micro-batch)
    takes the one-pass aggregate instead.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    placed = with_place(df)
    if placed is None:
        return (earliest_by if earliest else latest_by)(df, keys, order)
    place = ["_file", "_row"]
    pick = F.min_by if earliest else F.max_by
    winners = (
        placed.select(*dict.fromkeys(keys + order + [row_id] + place)).groupBy(*keys)
        .agg(pick(F.struct(*place), F.struct(*order, row_id, *place)).alias("_winner")).select("_winner.*")
    )
    return rows_at(placed, winners, bitmaps_at_once).select(*df.columns)
