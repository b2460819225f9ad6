"""User functions over rows: nulls, nested values, per-task setup and teardown."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators.user import apply_row_function, map_with_setup, running_reduce
from tidemark.plans.scan import ROWS_PER_BUCKET_CONF


@pytest.fixture
def rows(spark):
    return spark.createDataFrame([(1, None, "a b"), (2, 5, None), (3, 7, "")], "id long, n int, text string")


def test_map_keeps_nulls_and_takes_any_schema(rows):
    from decimal import Decimal

    def convert(row):
        assert row["n"] is None or isinstance(row["n"], int)
        return row["id"], None if row["n"] is None else Decimal(row["n"]) / 4, {"words": (row["text"] or "").split(), "n": row["n"]}

    schema = "id long, part decimal(10,2), info struct<words: array<string>, n: int>"
    got = apply_row_function(rows, convert, schema).orderBy("id").collect()
    assert [(r.part, r.info.words, r.info.n) for r in got] == [
        (None, ["a", "b"], None), (Decimal("1.25"), [], 5), (Decimal("1.75"), [], 7)]


def test_flat_map_and_filter(rows):
    words = apply_row_function(rows, lambda r: [(r["id"], w) for w in (r["text"] or "").split()], "id long, word string", "flat_map")
    assert sorted(map(tuple, words.collect())) == [(1, "a"), (1, "b")]
    kept = apply_row_function(rows, lambda r: r["n"] is not None, "", "filter")
    assert sorted(map(tuple, kept.collect())) == [(2, 5, None), (3, 7, "")]
    with pytest.raises(ValueError):
        apply_row_function(rows, len, "id long", "fold")


def test_teardown_runs_also_when_the_task_fails(spark, rows):
    folder = tempfile.mkdtemp(prefix="tidemark-setup-")

    def setup(task):
        open(f"{folder}/open-{task}", "w").close()
        return task

    def teardown(task):
        os.rename(f"{folder}/open-{task}", f"{folder}/closed-{task}")

    def run(task, batch):
        return pd.DataFrame({"id": batch["id"], "task": task})

    def fail(task, batch):
        raise RuntimeError("made to fail")

    got = map_with_setup(rows.repartition(2), setup, run, teardown, "id long, task int").collect()
    assert {r.id for r in got} == {1, 2, 3} and all(n.startswith("closed-") for n in os.listdir(folder))
    with pytest.raises(Exception, match="made to fail"):
        map_with_setup(rows.coalesce(1), setup, fail, teardown, "id long, task int").collect()
    assert all(n.startswith("closed-") for n in os.listdir(folder))


def test_running_reduce_keeps_the_order_of_its_arguments(spark, buckets):
    df = spark.createDataFrame([(i, None if i % 3 else "k", chr(97 + i)) for i in range(12)], "seq long, k string, c string")
    got = running_reduce(df, ["k"], ["seq"], {"text": F.col("c"), "rows": F.lit(1)},
                         lambda a, b: {"text": a["text"] + b["text"], "rows": a["rows"] + b["rows"]})
    seen = {}
    for r in got.orderBy("seq").collect():
        seen[r.k] = seen.get(r.k, "") + r.c
        assert (r.text, r.rows) == (seen[r.k], len(seen[r.k]))
    assert "".join(sorted(seen[None] + seen["k"])) == "abcdefghijkl"


def test_largest_rise_needs_no_neighbours(spark, buckets):
    from tidemark.jobs.sensors import widest_rise

    df = spark.createDataFrame(list(enumerate([50.0, 40.0, 45.0, 30.0, 38.0, 60.0])), "seq long, t double").withColumn("k", F.lit("s"))
    got = running_reduce(df, ["k"], ["seq"], {"lowest": F.col("t"), "highest": F.col("t"), "largest_rise": F.lit(0.0)}, widest_rise)
    assert [r.largest_rise for r in got.orderBy("seq").collect()] == [0, 0, 5, 5, 8, 30]


def test_keys_of_one_bucket_are_reduced_once(spark):
    df = spark.createDataFrame([(k, t) for k in range(6) for t in range(4)], "k long, t long")
    spark.conf.set(ROWS_PER_BUCKET_CONF, "4")
    try:
        got = running_reduce(df, ["k"], ["t"], {"total": F.col("t")}, lambda a, b: {"total": a["total"] + b["total"]})
        assert got._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
        assert sorted((r.t, r.total) for r in got.collect()) == sorted([(0, 0), (1, 1), (2, 3), (3, 6)] * 6)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
