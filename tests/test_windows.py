from pyspark.sql import functions as F

from tidemark.operators.windows import session_aggregate, sliding_aggregate, window_listing


def test_sliding_windows_hold_each_row_twice(spark):
    df = spark.createDataFrame([("k", 1000), ("k", 6000), ("k", 10000)], "k string, ts long")
    out = sliding_aggregate(df, ["k"], "ts", 10_000, 5_000, [F.count(F.lit(1)).alias("n")])
    got = sorted((r.window_start.timestamp(), r.n) for r in out.collect())
    assert got == [(-5.0, 1), (0.0, 2), (5.0, 2), (10.0, 1)]


def test_sessions_join_rows_exactly_one_gap_apart(spark, buckets):
    df = spark.createDataFrame([("k", 0), ("k", 10), ("k", 21)], "k string, t long")
    out = session_aggregate(df, ["k"], "t", 10, [F.count(F.lit(1)).alias("n")])
    assert sorted((r.session_start, r.session_end, r.n) for r in out.collect()) == [(0, 20, 2), (21, 31, 1)]


def test_window_listing_positions(spark):
    df = spark.createDataFrame([(1, "s", 12000), (2, "s", 11000), (3, "s", 25000)], "seq long, id string, ts long")
    out = window_listing(df, ["id"], "ts", 10_000, ["ts", "seq"]).orderBy("seq")
    assert [(r.position, r.window_rows) for r in out.collect()] == [(2, 2), (1, 2), (1, 1)]


def test_python_window_function_sees_key_bounds_and_rows(spark):
    import pandas as pd

    from tidemark.operators.windows import apply_window_function

    df = spark.createDataFrame([(1, "s", 12000), (2, "s", 11000), (3, "s", 25000)],
                               "seq long, id string, ts long")

    def reemit(key, start, end, rows):
        rows = rows.sort_values("ts")
        return pd.DataFrame({"seq": rows["seq"], "id": key[0], "start": start, "end": end,
                             "n": len(rows)})

    out = apply_window_function(df, ["id"], "ts", 10_000, reemit,
                                "seq long, id string, start long, end long, n long")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "s", 10000, 20000, 2), (2, "s", 10000, 20000, 2),
                                                       (3, "s", 20000, 30000, 1)]


def test_row_counter_reports_after_the_job(spark):
    from tidemark.operators.routing import count_rows

    passed, obs = count_rows(spark.range(0, 37), "rows")
    passed.write.format("noop").mode("overwrite").save()
    assert obs.get["rows"] == 37


def test_time_weighted_mean_over_parts_of_a_window(spark):
    from tidemark.operators.windows import time_weighted_mean

    rows = [(1, "a", 0, 10.0), (2, "a", 30, 99.0), (3, "a", 30, 20.0), (4, "a", 90, 40.0), (5, "a", 150, 7.0), (6, None, 99, 5.0)]
    df = spark.createDataFrame(rows, "seq long, k string, ts long, v double")
    for part in (1, 25, 100):
        got = time_weighted_mean(df, ["k"], "ts", 100, ["seq"], "v", "mean", part_ms=part).collect()
        assert sorted(map(tuple, got), key=str) == sorted(
            [("a", 0, 100, (10 * 30 + 20 * 60 + 40 * 10) / 100), ("a", 100, 50, 7.0), (None, 0, 1, 5.0)], key=str)
