from pyspark.sql import functions as F

from tidemark.operators.patterns import (first_following, optional_previous, repeats,
                                         strict_sequence)


def _events(spark, kinds, times=None):
    times = times or list(range(len(kinds)))
    return spark.createDataFrame([("u", i, t, k) for i, (k, t) in enumerate(zip(kinds, times))],
                                 "user string, id long, t long, kind string")


def test_three_failures_overlap(spark, buckets):
    df = _events(spark, ["fail"] * 4, [0, 10, 20, 30])
    fail = F.col("kind") == "fail"
    out = strict_sequence(df, ["user"], ["t", "id"], [fail] * 3, ["id", "t"], within=("t", 60))
    assert sorted(r.s2_t for r in out.collect()) == [20, 30]


def test_strict_sequence_is_broken_by_other_rows(spark, buckets):
    df = _events(spark, ["fail", "success", "fail", "fail"])
    fail = F.col("kind") == "fail"
    assert strict_sequence(df, ["user"], ["t", "id"], [fail] * 3, ["id"]).count() == 0


def test_within_is_exclusive(spark):
    df = _events(spark, ["fail"] * 3, [2, 32, 62])
    fail = F.col("kind") == "fail"
    assert strict_sequence(df, ["user"], ["t", "id"], [fail] * 3, ["id", "t"], within=("t", 60)).count() == 0


def test_followed_by_takes_the_first_later_match(spark, buckets):
    df = _events(spark, ["a", "x", "b", "b"])
    out = first_following(df, ["user"], ["t", "id"], F.col("kind") == "a", F.col("kind") == "b", ["id"])
    assert [(r.id, r.then_id) for r in out.collect()] == [(0, 2)]


def test_times_two_to_four_skips_other_rows(spark, buckets):
    df = _events(spark, ["a", "x", "a", "a"])
    out = repeats(df, ["user"], ["t", "id"], F.col("kind") == "a", 2, 4, ["id"])
    assert sorted((r.first_id, r.length, r.last_id) for r in out.collect()) == [(0, 2, 2), (0, 3, 3), (2, 2, 3)]


def test_optional_stage(spark, buckets):
    df = _events(spark, ["a", "b"])
    out = optional_previous(df, ["user"], ["t", "id"], F.col("kind") == "b", F.col("kind") == "a", ["id"])
    assert sorted((r.opt_id if r.opt_id is not None else -1, r.main_id) for r in out.collect()) == [(-1, 1), (0, 1)]
