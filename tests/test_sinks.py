import os
import tempfile

from tidemark.sinks.keyed_table import KeyedTable


def test_upserts_replace_by_key_and_replays_are_ignored(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="tidemark-kt-"), ["k"], order=["t"])
    table.upsert(spark.createDataFrame([("a", 1, 10), ("b", 1, 20)], "k string, t long, v long"), 0)
    table.upsert(spark.createDataFrame([("a", 2, 11), ("b", 0, 99)], "k string, t long, v long"), 1)
    assert not table.upsert(spark.createDataFrame([("a", 9, 0)], "k string, t long, v long"), 1)
    assert sorted((r.k, r.v) for r in table.read().collect()) == [("a", 11), ("b", 20)]


def test_only_own_superseded_snapshots_are_retired(spark):
    path = tempfile.mkdtemp(prefix="tidemark-kt-")
    KeyedTable(spark, path, ["k"]).upsert(spark.createDataFrame([("a", 0)], "k string, v long"), 0)
    table = KeyedTable(spark, path, ["k"], keep_versions=2)
    for v in range(1, 5):
        table.upsert(spark.createDataFrame([("a", v)], "k string, v long"), v)
    snapshots = sorted(n for n in os.listdir(path) if n.startswith("snapshot-"))
    assert [int(n.split("-")[1]) for n in snapshots] == [0, 3, 4]
    assert table.read().first().v == 4
