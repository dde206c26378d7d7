"""The command line writes a job's result."""

import os

from pipelens.__main__ import main


def test_cli_writes_csv(spark, data_root, tmp_path):
    out = str(tmp_path / "edges")
    main(["extract_lineage_edges", os.path.join(data_root, "sf0.001"), out, "--format", "csv"])
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["table_name", "upstream_table_name"] and back.count() > 0
