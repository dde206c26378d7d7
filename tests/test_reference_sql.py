"""Every job that has reference SQL gives the same bag of rows as DuckDB over the same tables."""

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from pipelens.catalog import jobs, reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, con, odd_dir, name):
    got = rows_of_spark(jobs()[name](spark, odd_dir))
    want = rows_of_duck(con, SQL[name])
    assert diff(got, want) == ""
