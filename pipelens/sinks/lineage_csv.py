"""Write the lineage report as headered CSV, rows in start order and then level.

The report is range-partitioned on the sort key, giving part files whose names
follow the row order. With ``single_file=True`` all rows go to one task, which
sorts them and writes one file: for readers that need it and small reports only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipelens import schemas

ORDER = ("start_pos", "level", "intermediate_table", "upstream_table")


MODES = ("append", "errorifexists", "ignore")


def write_lineage_csv(rows: DataFrame, path: str, mode: str = "append", single_file: bool = False) -> None:
    """Write ``rows`` (``start_pos`` plus the lineage columns) as the four-column CSV report.

    A rerun adds a new part file next to the earlier ones (``append``); modes
    that would remove earlier reports are not offered.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    names = schemas.REPORT_COLUMNS
    keyed = rows.select(*ORDER, "root_table")
    if single_file:
        ordered = keyed.repartition(1).sortWithinPartitions(*ORDER)
    else:
        ordered = keyed.orderBy(*ORDER)
    out = ordered.select(
        F.col("root_table").alias(names[0]),
        F.col("intermediate_table").alias(names[1]),
        F.col("upstream_table").alias(names[2]),
        F.col("level").cast("long").alias(names[3]),
    )
    out.write.mode(mode).option("header", "true").csv(path)
