from pyspark.sql import functions as F

from tidemark.operators.counts import count_window, sliding_count_window
from tidemark.operators.running import (retract_changelog, running_count, running_extreme,
                                        running_max_by, running_sum)


def _triples(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "seq long, f0 string, f1 string, f2 long")


def test_running_sum_per_key(spark, buckets):
    df = spark.createDataFrame([(0, "1", 2, 2), (1, "2", 3, 1), (2, "2", 2, 4), (3, "1", 5, 3)],
                               "seq long, k string, a long, b long")
    out = running_sum(df, ["k"], ["seq"], "a", "a_sum").orderBy("seq")
    assert [(r.k, r.a_sum, r.b) for r in out.collect()] == [("1", 2, 2), ("2", 3, 1), ("2", 5, 4), ("1", 7, 3)]


def test_running_min_keeps_first_row_fields(spark, buckets):
    df = _triples(spark, [("ada", "north", 800), ("ben", "north", 1000), ("cleo", "north", 600),
                          ("dov", "south", 300)])
    out = running_extreme(df, ["f1"], ["seq"], "f2", "min", "m", ["f0"]).orderBy("seq")
    assert [(r.first_f0, r.f1, r.m) for r in out.collect()] == [
        ("ada", "north", 800), ("ada", "north", 800), ("ada", "north", 600), ("dov", "south", 300)]


def test_running_max_by_prefers_the_later_row_on_ties(spark, buckets):
    df = spark.createDataFrame([(1, "s", 30.0), (2, "s", 30.0), (3, "s", 20.0)], "seq long, id string, t double")
    out = running_max_by(df, ["id"], ["seq"], "t", ["seq"]).orderBy("seq")
    assert [r.best_seq for r in out.collect()] == [1, 2, 2]


def test_changelog_retracts_then_adds(spark, buckets):
    df = spark.createDataFrame([(1, "eth", 10), (2, "btc", 5), (3, "eth", 7), (4, "eth", 0)],
                               "line_no long, id string, total long")
    out = retract_changelog(df, ["id"], ["line_no"], "total").orderBy("line_no", "change")
    assert [(r.id, r.is_add, r.total_sum) for r in out.collect()] == [
        ("eth", True, 10), ("btc", True, 5), ("eth", False, 10), ("eth", True, 17)]


def test_running_count_counts_repeated_rows_separately(spark, buckets):
    df = spark.createDataFrame([(1, "u", 5), (1, "u", 5), (2, "u", 7), (3, "v", 1)],
                               "event_id long, user_id string, ts long")
    out = running_count(df, ["user_id"], ["ts", "event_id"])
    got = sorted((r.user_id, r["count"]) for r in out.collect())
    assert got == [("u", 1), ("u", 2), ("u", 3), ("v", 1)]


def test_count_window_emits_full_groups_only(spark, buckets):
    df = spark.createDataFrame([(i, "s", float(i)) for i in range(1, 9)], "seq long, id string, v double")
    out = count_window(df, ["id"], ["seq"], "v", 3, ["seq"]).orderBy("group_no")
    assert [(r.group_no, r.last_seq, r.v_sum) for r in out.collect()] == [(1, 3, 6.0), (2, 6, 15.0)]


def test_sliding_count_window_has_short_leading_windows(spark, buckets):
    df = spark.createDataFrame([(i, "s", float(i)) for i in range(1, 9)], "seq long, id string, v double")
    out = sliding_count_window(df, ["id"], ["seq"], "v", 5, 2, ["seq"]).orderBy("seq")
    assert [(r.rows, r.v_sum) for r in out.collect()] == [(2, 3.0), (4, 10.0), (5, 20.0), (5, 30.0)]
    assert out.where(F.col("seq") % 2 == 1).count() == 0


def test_fold_joins_texts_and_sums_across_buckets(spark, buckets):
    from tidemark.operators.running import running_fold

    rows = [(i, "ann" if i % 3 else "bo", f"c{i}", i) for i in range(1, 10)]
    df = spark.createDataFrame(rows, "line_no long, name string, cls string, score long")
    out = running_fold(df, ["name"], ["line_no"], joins={"cls": ":"}, sums=["score"]).orderBy("line_no")
    seen = {}
    for r in out.collect():
        prev = seen.get(r.name, ([], 0))
        seen[r.name] = (prev[0] + [r.cls], prev[1] + r.score)
        assert r.folded_cls == ":".join(seen[r.name][0]) and r.folded_score == seen[r.name][1]


def test_null_keys_form_one_group_across_buckets(spark, buckets):
    df = spark.createDataFrame([(i, None if i % 2 else "k", 1) for i in range(12)],
                               "seq long, k string, v long")
    out = running_sum(df, ["k"], ["seq"], "v", "s").orderBy("seq")
    assert [r.s for r in out.collect() if r.k is None] == [1, 2, 3, 4, 5, 6]


def test_fold_groups_null_keys_across_buckets(spark, buckets):
    from tidemark.operators.running import running_fold

    df = spark.createDataFrame([(i, None, f"c{i}") for i in range(5)], "line_no long, name string, cls string")
    out = running_fold(df, ["name"], ["line_no"], joins={"cls": ":"}).orderBy("line_no")
    assert [r.folded_cls for r in out.collect()][-1] == "c0:c1:c2:c3:c4"


def test_word_counts_go_on_from_earlier_totals(spark, buckets):
    from tidemark.jobs.chat import word_occurrence_counts

    messages = spark.createDataFrame([(5, "tea milk tea"), (6, "milk tea"), (7, None), (8, "salt")], "msg_id long, body string")
    earlier = spark.createDataFrame([("tea", 10), ("rice", 4)], "word string, total long")
    got = word_occurrence_counts(messages, earlier).collect()
    assert sorted(tuple(r) for r in got if r.pos is not None) == [
        (5, 0, "tea", 11), (5, 1, "milk", 1), (5, 2, "tea", 12), (6, 0, "milk", 2), (6, 1, "tea", 13), (8, 0, "salt", 1)]
    assert sorted((r["word"], r["count"]) for r in got if r.pos is None) == [("rice", 4), ("tea", 10)]
