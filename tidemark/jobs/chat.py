"""Jobs over chat messages: keyword rules, term lists, tag splitting and word
counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import WHITESPACE, split_tokens, utf16_length
from tidemark.functions.time import align_ms, ms_to_timestamp
from tidemark.operators._order import ordered
from tidemark.operators.joins import lateral_split, mark_unlisted, rule_in_force
from tidemark.operators.terms import find_terms
from tidemark.plans.scan import Agg, prefix_scan
from tidemark.sources.tables import read_table

# Keyword in force before the first rule arrives.
INITIAL_KEYWORD = "java"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages")


def keyword_filter(msgs: DataFrame, rules: DataFrame, initial: str | None = INITIAL_KEYWORD
                   ) -> DataFrame:
    """Messages whose body contains the keyword in force at their time.

    Each rule replaces the previous keyword from its own time on; before the
    first rule ``initial`` applies (with a null ``rule_id``), or nothing when
    ``initial`` is None.  Output: ``msg_id, ts_ms, rule_id, keyword``.
    """
    ruled = rule_in_force(msgs.select("msg_id", "ts_ms", "body"),
                          rules.select(F.col("rule_id"), F.col("ts_ms").alias("rule_ts_ms"),
                                       F.col("keyword")),
                          "ts_ms", "rule_ts_ms", "rule_id", ["rule_id", "keyword"])
    keyword = F.col("keyword") if initial is None else F.coalesce(F.col("keyword"), F.lit(initial))
    out = ruled.withColumn("keyword", keyword)
    return (out.where(F.col("body").isNotNull() & F.col("keyword").isNotNull()
                      & F.col("body").contains(F.col("keyword")))
            .select("msg_id", "ts_ms", "rule_id", "keyword"))


def keyword_rule_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat messages that contain the filter keyword in force at their time."""
    return keyword_filter(messages(spark, data_dir), read_table(spark, data_dir, "keyword_rules"))


_RULE_OF_MESSAGE = """
WITH r AS (SELECT rule_id, ts_ms AS rts, keyword,
                  lead(ts_ms) OVER (ORDER BY ts_ms, rule_id) AS nts FROM keyword_rules),
v AS (SELECT * FROM r WHERE nts IS NULL OR nts > rts),
m AS (SELECT c.msg_id, c.ts_ms, c.body, v.rule_id, v.keyword
      FROM chat_messages c LEFT JOIN v ON c.ts_ms >= v.rts AND (v.nts IS NULL OR c.ts_ms < v.nts))
"""

KEYWORD_RULE_FILTER_SQL = _RULE_OF_MESSAGE + """
SELECT msg_id, ts_ms, rule_id, coalesce(keyword, 'java') AS keyword FROM m
WHERE body IS NOT NULL AND contains(body, coalesce(keyword, 'java'))
"""


def keyword_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every keyword rule, the number of messages it let through while in force."""
    rules = read_table(spark, data_dir, "keyword_rules")
    passed = keyword_filter(messages(spark, data_dir), rules, initial=None)
    hits = passed.groupBy("rule_id").agg(F.count(F.lit(1)).alias("hits"))
    return (rules.select("rule_id", "keyword").join(hits, on="rule_id", how="left")
            .select("rule_id", "keyword", F.coalesce(F.col("hits"), F.lit(0)).alias("hits")))


KEYWORD_RULE_HITS_SQL = _RULE_OF_MESSAGE + """
SELECT k.rule_id, k.keyword, count(m.msg_id) AS hits
FROM keyword_rules k LEFT JOIN m ON m.rule_id = k.rule_id AND m.body IS NOT NULL
     AND contains(m.body, m.keyword)
GROUP BY k.rule_id, k.keyword
"""


def term_marking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message, prefixed ``!!!`` unless it contains a listed term."""
    out = mark_unlisted(messages(spark, data_dir), "body",
                        read_table(spark, data_dir, "blocked_terms"), "term", ["msg_id"])
    return out.select("msg_id", "matched", "marked")


TERM_MARKING_SQL = """
WITH t AS (SELECT DISTINCT term FROM blocked_terms),
f AS (SELECT c.msg_id, c.body,
             coalesce(c.body IS NOT NULL AND EXISTS (SELECT 1 FROM t WHERE contains(c.body, t.term)), false)
               AS matched
      FROM chat_messages c)
SELECT msg_id, matched, CASE WHEN matched THEN body ELSE '!!!' || body END AS marked FROM f
"""

def blocked_term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listed term, the messages that contain it, their senders and the time of the last."""
    terms = read_table(spark, data_dir, "blocked_terms").select("term").distinct()
    found = find_terms(messages(spark, data_dir).select("sender", "ts_ms", "body"), "body", terms, "term")
    usage = found.groupBy("term").agg(F.count("*").alias("messages"), F.countDistinct("sender").alias("senders"),
                                      F.max("ts_ms").alias("last_ts_ms"))
    return terms.join(usage, "term", "left").select(
        "term", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("messages", "senders")], "last_ts_ms")


BLOCKED_TERM_USAGE_SQL = """
SELECT t.term, count(m.msg_id) AS messages, count(DISTINCT m.sender) AS senders, max(m.ts_ms) AS last_ts_ms
FROM (SELECT DISTINCT term FROM blocked_terms) t LEFT JOIN chat_messages m ON contains(m.body, t.term)
GROUP BY t.term
"""


# A table function usable from SQL: ``SELECT ... FROM t, LATERAL split_tags(t.tags)``.
SPLIT_TAGS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION split_tags(tags STRING)
RETURNS TABLE (pos INT, word STRING, length INT)
RETURN SELECT pos, word, CAST(octet_length(encode(word, 'UTF-16BE')) DIV 2 AS INT) AS length
FROM (SELECT posexplode(
        CASE WHEN tags = '' THEN array('')
             WHEN regexp_replace(tags, '#+\\\\z', '') = '' THEN CAST(array() AS ARRAY<STRING>)
             ELSE split(regexp_replace(tags, '#+\\\\z', ''), '#', -1) END) AS (pos, word))
"""


def register_split_tags(spark: SparkSession) -> None:
    """Register ``split_tags`` as a SQL table function in this session."""
    spark.sql(SPLIT_TAGS_FUNCTION)


def _tag_split(spark: SparkSession, data_dir: str, outer: bool) -> DataFrame:
    register_split_tags(spark)
    df = messages(spark, data_dir).select("msg_id", "tags")
    out = lateral_split(df, "tags", split_tokens(F.col("tags"), "#"), outer=outer)
    return out.select("msg_id", F.col("pos").cast("int"), "word", utf16_length("word").alias("length"))


def tag_split_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message joined to the words and UTF-16 lengths of its ``#`` tags."""
    return _tag_split(spark, data_dir, outer=False)


def tag_split_left_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``tag_split_lateral``, keeping messages without words as one row of nulls."""
    return _tag_split(spark, data_dir, outer=True)


_TAG_WORDS = """
WITH s AS (SELECT msg_id,
                  CASE WHEN tags IS NULL THEN NULL WHEN tags = '' THEN [''::VARCHAR]
                       WHEN regexp_replace(tags, '#+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(tags, '#+$', ''), '#') END AS w
           FROM chat_messages),
x AS (SELECT msg_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM s)
"""
TAG_SPLIT_LATERAL_SQL = _TAG_WORDS + """
SELECT msg_id, pos, word,
       CAST(length(word) + length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM x
"""
TAG_SPLIT_LEFT_LATERAL_SQL = TAG_SPLIT_LATERAL_SQL + """
UNION ALL SELECT msg_id, NULL, NULL, NULL FROM chat_messages
WHERE msg_id NOT IN (SELECT msg_id FROM x)
"""


def body_words(df: DataFrame, delimiter: str = " ", regex: bool = False) -> DataFrame:
    """One row per token of each non-null body with its 0-based ``pos``."""
    words = split_tokens(F.col("body"), delimiter, regex=regex)
    return df.where(F.col("body").isNotNull()).select(
        "*", F.posexplode(words).alias("pos", "word"))


def hourly_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each word of chat messages per hour of event time."""
    words = body_words(messages(spark, data_dir).select("ts_ms", "body"))
    out = (words.withColumn("_h", align_ms(F.col("ts_ms"), 3_600_000))
           .groupBy("_h", "word").agg(F.count(F.lit(1)).alias("count")))
    return out.select(ms_to_timestamp("_h").alias("hour_start"), "word", "count")


_SPACE_WORDS = """
WITH s AS (SELECT msg_id, ts_ms,
                  CASE WHEN body = '' THEN [''::VARCHAR]
                       WHEN regexp_replace(body, ' +$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(body, ' +$', ''), ' ') END AS w
           FROM chat_messages WHERE body IS NOT NULL),
x AS (SELECT msg_id, ts_ms, unnest(w) AS word FROM s)
"""
HOURLY_WORD_COUNTS_SQL = _SPACE_WORDS + """
SELECT epoch_ms(ts_ms - ts_ms % 3600000) AS hour_start, word, count(*) AS count FROM x GROUP BY ALL
"""


def word_occurrence_counts(df: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Running count of every word over messages in ``(msg_id, pos)`` order,
    words split on single whitespace characters.

    ``earlier`` (``word``, ``total``) holds what was counted before.  Each total takes part
    as a first occurrence that weighs as much, without ``msg_id`` and ``pos``, so a word's
    occurrences need not meet in one task to find it.
    """
    words = body_words(df.select("msg_id", "body"), WHITESPACE, regex=True)
    words = words.select("msg_id", F.col("pos").cast("int"), "word", F.lit(1).cast("long").alias("n"))
    if earlier is not None:
        words = words.unionByName(earlier.select("word", F.col("total").alias("n")), allowMissingColumns=True)
    out = prefix_scan(ordered(words, ["msg_id", "pos"]), ["word"], [Agg("count", "sum", F.col("n"))])
    return out.select("msg_id", "pos", "word", "count")


STREAMING_WORD_COUNT_SQL = """
WITH s AS (SELECT msg_id,
                  CASE WHEN body = '' THEN [''::VARCHAR]
                       WHEN regexp_replace(body, '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(regexp_replace(body, '[ \\t\\n\\x0B\\f\\r]+$', ''),
                                                  '[ \\t\\n\\x0B\\f\\r]') END AS w
           FROM chat_messages WHERE body IS NOT NULL),
x AS (SELECT msg_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM s)
SELECT msg_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY msg_id, pos
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM x
"""
