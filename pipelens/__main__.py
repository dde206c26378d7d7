"""Run one job of the catalog and write its result.

    python -m pipelens JOB DATA_DIR OUT_DIR [--format parquet|csv|json]
    python -m pipelens write_report DATA_DIR OUT_DIR [--edges-csv PATH] [--table NAME ...] [--levels N]
    python -m pipelens write_configs DATA_DIR ROOT [--org NAME] [--environment NAME] [--size N]
                                        [--since INSTANT] [--until INSTANT] [--run NAME]

``write_report`` writes the lineage report as CSV, ``write_configs`` one JSON
file per exported pipeline and the rejects beside them, from the config
responses fetched from ``--since`` on and before ``--until``. A stopped export
can simply be started again; ``--run`` names it, so that it cleans up its own
unfinished files.

DATA_DIR holds the landed tables as ``<table>.parquet``. The session is taken
from the environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pipelens.catalog import jobs
from pipelens.plans import export, lineage


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pipelens")
    parser.add_argument("job", choices=["write_report", "write_configs", *sorted(jobs())])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--mode", default="errorifexists", choices=("errorifexists", "append"))
    parser.add_argument("--edges-csv", help="headered CSV files with the edges of the report")
    parser.add_argument("--table", action="append", help="report this table instead of the start tables")
    parser.add_argument("--levels", type=int, default=lineage.MAX_LEVEL)
    parser.add_argument("--org", default=export.ORG)
    parser.add_argument("--environment", default=export.ENVIRONMENT)
    parser.add_argument("--size", type=int, default=export.PAGE_SIZE, help="entries read from each project's listing")
    parser.add_argument("--since", help="first instant of the config responses to export, as 2026-07-15T00:00:00+00:00")
    parser.add_argument("--until", help="end of the config responses to export, excluded")
    parser.add_argument("--run", help="name of the export, to restart a stopped one")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pipelens-{args.job}").getOrCreate()
    if args.job == "write_report":
        lineage.run_lineage_report(
            spark, args.data_dir, args.out_dir, args.levels, args.mode, edges_csv=args.edges_csv, tables=args.table
        )
        return
    if args.job == "write_configs":
        export.run_export(
            spark, args.data_dir, args.out_dir, args.org, args.environment, args.size,
            since=args.since, until=args.until, run=args.run,
        )
        return
    df = jobs()[args.job](spark, args.data_dir)
    writer = df.write.mode(args.mode)
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.out_dir)


if __name__ == "__main__":
    main()
