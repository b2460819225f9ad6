import random

import pytest

from tidemark.jobs.chat import blocked_term_usage
from tidemark.operators.joins import contains_any
from tidemark.operators.terms import find_terms

TEXTS = [None, "", "ab", "xabcx", "ABC", "bcbc abc", "naïve 😀 café", "naïve", " a b "]
TERMS = ["a", "ab", "abc", "bc", "c", "b", "😀", "ï", "caf", "zz", " ", "ab", None]


@pytest.mark.parametrize("terms", [TERMS, [*TERMS, ""], ["zz"], [None], []])
@pytest.mark.parametrize("automaton_chars", [3, 10_000])
def test_terms_equal_a_search_for_each(spark, terms, automaton_chars):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id long, body string")
    listed = spark.createDataFrame([(t,) for t in terms], "term string")
    got = find_terms(rows, "body", listed, "term", automaton_chars=automaton_chars).collect()
    expected = [(i, t) for i, text in enumerate(TEXTS) for t in {t for t in terms if t is not None} if text is not None and t in text]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_long_lists_mark_the_same_texts(spark):
    draw = random.Random(2)
    terms = ["".join(draw.choices("abcdef", k=5)) for _ in range(300)]
    texts = ["".join(draw.choices("abcdef ", k=60)) for _ in range(200)] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, body string")
    listed = spark.createDataFrame([(t,) for t in terms], "term string")
    expected = [(i, t is not None and any(x in t for x in terms)) for i, t in enumerate(texts)]
    assert {m for _, m in expected} == {True, False}
    for native, most in ((1000, 1000), (10, 1000), (10, 100)):  # each term by itself, one automaton, several arrays
        got = contains_any(rows, "body", listed, "term", ["id"], native_terms=native, max_terms=most)
        assert sorted((r.id, r.matched) for r in got.collect()) == expected


def test_usage_counts_messages_and_senders(spark, tmp_path):
    messages = [(1, 5, "u", "ab", None), (2, 9, "u", "xab ab", None), (3, 7, "v", "b", None), (4, 8, "v", None, None)]
    spark.createDataFrame(messages, "msg_id long, ts_ms long, sender string, body string, tags string").write.parquet(f"{tmp_path}/chat_messages.parquet")
    spark.createDataFrame([(1, "ab"), (2, "b"), (3, "zz"), (4, "b"), (5, "")], "term_id long, term string").write.parquet(f"{tmp_path}/blocked_terms.parquet")
    assert sorted(map(tuple, blocked_term_usage(spark, str(tmp_path)).collect())) == [
        ("", 3, 2, 9), ("ab", 2, 1, 9), ("b", 3, 2, 9), ("zz", 0, 0, None)]
