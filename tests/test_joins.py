import pytest
from pyspark.sql import functions as F

from tidemark.jobs.chat import keyword_filter
from tidemark.operators.control import timed_gate
from tidemark.operators.joins import interval_join, lateral_split, mark_unlisted, window_join
from tidemark.functions.text import split_tokens


def test_window_join_pairs_within_a_window(spark):
    left = spark.createDataFrame([("a", 1000), ("b", 1000), ("a", 2000), ("b", 2000)], "k string, lt long")
    right = spark.createDataFrame([("a", 3000), ("b", 3000), ("c", 4000)], "k string, rt long")
    out = window_join(left, right, ["k"], "lt", "rt", 5000)
    assert sorted((r.k, r.lt, r.rt) for r in out.collect()) == [
        ("a", 1000, 3000), ("a", 2000, 3000), ("b", 1000, 3000), ("b", 2000, 3000)]


def test_interval_join_includes_both_bounds(spark):
    left = spark.createDataFrame([("u", 1_600_000)], "k string, lt long")
    right = spark.createDataFrame([("u", t * 1000) for t in (999, 1000, 1300, 1600, 1601)], "k string, rt long")
    out = interval_join(left, right, ["k"], "lt", "rt", -600_000, 0)
    assert sorted(r.rt for r in out.collect()) == [1_000_000, 1_300_000, 1_600_000]


def test_left_lateral_split_keeps_rows_without_words(spark):
    df = spark.createDataFrame([(1, "#"), (2, "hello#world")], "id long, tags string")
    out = lateral_split(df, "tags", split_tokens("tags", "#"), outer=True)
    assert sorted((r.id, r.pos, r.word) for r in out.collect() if r.id == 2) == [(2, 0, "hello"), (2, 1, "world")]
    assert [(r.pos, r.word) for r in out.collect() if r.id == 1] == [(None, None)]


def test_mark_unlisted_prefixes_lines_without_terms(spark):
    terms = spark.createDataFrame([(1, "rain"), (2, "hail")], "term_id long, term string")
    lines = spark.createDataFrame([(1, "hi rain"), (2, "hello"), (3, None)], "id long, body string")
    for max_terms in (20_000, 1):
        out = mark_unlisted(lines, "body", terms, "term", ["id"], max_terms=max_terms).orderBy("id")
        assert [(r.matched, r.marked) for r in out.collect()] == [
            (True, "hi rain"), (False, "!!!hello"), (False, None)]


def test_keyword_rule_replaces_the_initial_keyword(spark):
    rules = spark.createDataFrame([(1, 10, "spark")], "rule_id long, ts_ms long, keyword string")
    msgs = spark.createDataFrame([(1, 5, "java"), (2, 15, "java"), (3, 6, "spark"), (4, 10, "spark")],
                                 "msg_id long, ts_ms long, body string")
    out = keyword_filter(msgs, rules).orderBy("msg_id")
    assert [(r.msg_id, r.rule_id, r.keyword) for r in out.collect()] == [(1, None, "java"), (4, 1, "spark")]


def test_gate_opens_and_earlier_timers_close_it(spark, buckets):
    switches = spark.createDataFrame([(1, "s", 100, 1000), (2, "s", 700, 1000), (3, "s", 50, None)],
                                     "seq long, id string, issued long, dur long")
    data = spark.createDataFrame([(i, "s", t) for i, t in enumerate([50, 100, 600, 1099, 1100, 1500, 1800])],
                                 "seq long, id string, ts long")
    out = timed_gate(data, switches, "id", "ts", "issued", "dur")
    assert sorted(r.ts for r in out.collect()) == [100, 600, 1099]
    assert out.where(F.col("id") != "s").count() == 0


def test_split_tags_is_a_sql_table_function(spark):
    from tidemark.jobs.chat import register_split_tags

    register_split_tags(spark)
    spark.createDataFrame([(1, "a##b"), (2, "#"), (3, None), (4, "hello#world😀")],
                          "msg_id long, tags string").createOrReplaceTempView("tagged")
    rows = spark.sql("SELECT t.msg_id, s.pos, s.word, s.length FROM tagged t, LATERAL split_tags(t.tags) s").collect()
    assert sorted(tuple(r) for r in rows) == [(1, 0, "a", 1), (1, 1, "", 0), (1, 2, "b", 1),
                                              (4, 0, "hello", 5), (4, 1, "world😀", 7)]
    left = spark.sql("SELECT t.msg_id, s.word FROM tagged t LEFT JOIN LATERAL split_tags(t.tags) s ON true")
    assert sorted((r.msg_id, r.word) for r in left.collect() if r.msg_id in (2, 3)) == [(2, None), (3, None)]


def test_long_term_lists_are_split(spark):
    from tidemark.operators.joins import contains_any

    terms = spark.createDataFrame([(f"term{i}x",) for i in range(50)], "term string")
    lines = spark.createDataFrame([(i, f"has term{i}x" if i % 2 else "has none") for i in range(40)] + [(99, None)], "id long, body string")
    for most in (7, 1000):
        got = contains_any(lines, "body", terms, "term", ["id"], max_terms=most).collect()
        assert {r.id for r in got if r.matched} == set(range(1, 40, 2)) and len(got) == 41


def test_no_rules_keep_the_column_types(spark):
    from tidemark.operators.joins import rule_in_force

    rules = spark.createDataFrame([], "rule_id long, ts long, keyword string")
    out = rule_in_force(spark.createDataFrame([(5,)], "t long"), rules, "t", "ts", "rule_id", ["rule_id", "keyword"])
    assert out.dtypes == [("t", "bigint"), ("rule_id", "bigint"), ("keyword", "string")]


def test_every_side_row_is_appended(spark):
    from tidemark.operators.joins import append_side_text

    side = spark.createDataFrame([("a",), ("b",)], "s string")
    out = append_side_text(spark.createDataFrame([("x",), ("y",)], "t string"), "t", side, "s")
    assert sorted(r.enriched for r in out.collect()) == ["xab", "yab"]


def test_split_tags_keeps_a_word_before_a_final_line_feed(spark):
    from tidemark.jobs.chat import register_split_tags

    register_split_tags(spark)
    rows = spark.sql("SELECT word FROM (SELECT 'a#\\n' AS tags) t, LATERAL split_tags(t.tags)").collect()
    assert [r.word for r in rows] == ["a", "\n"]


def test_a_large_side_text_is_refused(spark, monkeypatch):
    from tidemark.operators import joins

    monkeypatch.setattr(joins, "SIDE_BYTES", 3)
    rows = spark.createDataFrame([("x",)], "line string")
    assert joins.append_side_text(rows, "line", spark.createDataFrame([("abc",)], "s string"), "s").first().enriched == "xabc"
    with pytest.raises(ValueError, match="too large"):
        joins.append_side_text(rows, "line", spark.createDataFrame([("abcd",)], "s string"), "s")
