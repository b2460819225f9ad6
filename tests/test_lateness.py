from pyspark.sql import functions as F

from tidemark.operators.lateness import (lateness_class, punctuated_watermark, split_late,
                                         window_firings)


def _arrivals(spark, values, keys=None):
    keys = keys or ["s"] * len(values)
    return spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(zip(keys, values))],
                                 "seq long, key string, ts long")


def test_ascending_watermark_marks_late_rows(spark, buckets):
    df = _arrivals(spark, [1000, 5000, 4999, 4998, 5000, 2000])
    out = split_late(df, ["seq"], "ts").orderBy("seq")
    assert [r.ts for r in out.collect() if r.is_late] == [4998, 2000]


def test_punctuated_watermark_publishes_at_markers(spark, buckets):
    df = _arrivals(spark, [20000, 3000, 4000, 6000], ["x", "x", "log", "x"])
    out = punctuated_watermark(df, ["seq"], "ts", F.col("key") == "log", 5000).orderBy("seq")
    assert [r.watermark_ms for r in out.collect()] == [None, None, None, 15000]


def test_allowed_lateness_classes_and_firings(spark, buckets):
    df = _arrivals(spark, [1000, 2000, 10000, 3000, 15000, 4000])
    classified = lateness_class(df, ["seq"], "ts", 5000, 5000, 5000)
    classes = {r.ts: r.lateness for r in classified.collect()}
    assert classes[3000] == "update" and classes[4000] == "expired"
    assert classes[1000] == classes[2000] == classes[10000] == classes[15000] == "on_time"
    fired = window_firings(classified, ["key"], ["seq"])
    got = sorted((r.window_start_ms, r.firing, r.row_count, r.is_update) for r in fired.collect())
    assert got == [(0, 1, 2, False), (0, 2, 3, True), (10000, 1, 1, False), (15000, 1, 1, False)]


def test_expired_rows_behind_window_lateness(spark, buckets):
    df = _arrivals(spark, [1000, 10000, 2000, 15000, 3000])
    classified = lateness_class(df, ["seq"], "ts", 10000, 0, 5000)
    classes = {r.ts: r.lateness for r in classified.collect()}
    assert classes[2000] == "update" and classes[3000] == "expired"


def test_window_without_on_time_rows_fires_first_on_update(spark):
    df = _arrivals(spark, [20000, 3000, 4000])
    classified = lateness_class(df, ["seq"], "ts", 5000, 0, 20000)
    fired = window_firings(classified, ["key"], ["seq"])
    got = sorted((r.window_start_ms, r.firing, r.row_count, r.is_update) for r in fired.collect())
    assert got == [(0, 1, 1, False), (0, 2, 2, True), (20000, 1, 1, False)]
