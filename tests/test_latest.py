"""Latest row per key, with wide columns fetched by their place in the files."""

import random

import pytest

from pipelens.operators.latest import latest_rows


@pytest.fixture(scope="module")
def responses(spark, tmp_path_factory):
    """70,000 rows in one file, some more in others; repeated rows, equal times, and a key with a third of all rows."""
    rng = random.Random(8)
    rows = []
    for k in range(70_000):
        name = "hot" if rng.random() < 0.3 else rng.choice([None, "", *(f"job{j}" for j in range(500))])
        rows.append((k, name, rng.randrange(3000), f"body of {k}"))
    more = [rng.choice(rows) for _ in range(300)] + [(80_000 + k, f"new{k}", k, None) for k in range(50)]
    path = str(tmp_path_factory.mktemp("latest") / "t")
    schema = "request_id long, name string, at int, body string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    spark.createDataFrame(more, schema).repartition(3).write.mode("append").parquet(path)
    return path, rows + more


@pytest.mark.parametrize("earliest", [False, True])
@pytest.mark.parametrize("bitmaps_at_once", [1, 1000])
def test_one_row_per_key(spark, responses, earliest, bitmaps_at_once):
    path, rows = responses
    best = {}
    for row in rows:
        order = (row[2], row[0])
        if row[1] not in best or (order < best[row[1]][0] if earliest else order > best[row[1]][0]):
            best[row[1]] = order, row
    found = latest_rows(spark.read.parquet(path), "name", ["at", "request_id"], "request_id", earliest, bitmaps_at_once)
    assert sorted(map(tuple, found.collect()), key=str) == sorted((row for _, row in best.values()), key=str)


@pytest.mark.parametrize("bitmaps_at_once", [1, 1000])
def test_bodies_are_never_shuffled(spark, responses, bitmaps_at_once):
    found = latest_rows(spark.read.parquet(responses[0]), "name", ["at", "request_id"], "request_id", bitmaps_at_once=bitmaps_at_once)
    plan = found._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and all("BroadcastExchange" in line for line in exchanges)


def test_no_rows(spark, responses):
    table = spark.read.parquet(responses[0]).where("at < 0")
    assert latest_rows(table, "name", ["at"], "request_id").collect() == []
