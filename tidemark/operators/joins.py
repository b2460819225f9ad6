"""Joins of keyed events: interval, window, as-of rule and list lookups.

Each join keeps an equality key so the shuffle is by key and time bucket, never
a nested loop: interval bounds become bucket equalities plus a range filter,
and rule validity ranges are spread over time buckets.  Small reference sides
are broadcast only after their size has been checked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import align_ms, floor_div
from tidemark.operators.terms import flag_texts
from tidemark.plans.scan import Agg, order_input, prefix_scan

# Largest reference table (rows) that is broadcast to every task.
BROADCAST_ROWS = 2_000_000
# Largest side text that is sent to every task and appended to every row.
SIDE_BYTES = 8 << 20


def interval_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str,
                  right_ts: str, lower_ms: int, upper_ms: int) -> DataFrame:
    """Pair rows of equal keys where ``right_ts`` lies in
    ``[left_ts + lower_ms, left_ts + upper_ms]``, both bounds included.

    Both sides are bucketed by time with the interval's width; the left side is
    copied to every bucket its interval touches, so the join is an equi-join on
    ``(keys, bucket)`` followed by the exact range filter.  Column names of the
    two sides must differ apart from ``keys``.
    """
    width = max(1, upper_ms - lower_ms + 1)
    lo_b = floor_div(F.col(left_ts) + F.lit(lower_ms), width)
    hi_b = floor_div(F.col(left_ts) + F.lit(upper_ms), width)
    l2 = left.withColumn("_tm_b", F.explode(F.sequence(lo_b, hi_b)))
    r2 = right.withColumn("_tm_b", floor_div(F.col(right_ts), width))
    joined = l2.join(r2, on=[*keys, "_tm_b"], how="inner")
    cond = F.col(right_ts).between(F.col(left_ts) + F.lit(lower_ms), F.col(left_ts) + F.lit(upper_ms))
    return joined.where(cond).drop("_tm_b")


def window_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str, right_ts: str,
                size_ms: int) -> DataFrame:
    """Pair every left row with every right row of the same key and tumbling
    window; adds ``window_start_ms``.  Windows with rows on one side only give
    nothing."""
    l2 = left.withColumn("window_start_ms", align_ms(F.col(left_ts), size_ms))
    r2 = right.withColumn("window_start_ms", align_ms(F.col(right_ts), size_ms))
    return l2.join(r2, on=[*keys, "window_start_ms"], how="inner")


def rule_in_force(events: DataFrame, rules: DataFrame, event_ts: str, rule_ts: str,
                  rule_order: str, rule_cols: list[str]) -> DataFrame:
    """Attach to each event the rule in force at its time: the rule with the
    largest ``(rule_ts, rule_order)`` among rules with ``rule_ts <= event_ts``.

    A rule applies from its own time up to the next rule.  Events before every
    rule get null rule columns.  Rule validity ranges are spread over time
    buckets of about one rule each, and events join on their bucket, so each
    event meets about one candidate.  The spread rules table has at most twice
    as many rows as rules and is broadcast when that count is within
    ``BROADCAST_ROWS``.
    """
    stats = rules.agg(F.count(F.lit(1)).alias("n"), F.min(rule_ts).alias("lo"),
                      F.max(rule_ts).alias("hi")).first()
    n = stats["n"]
    if n == 0:
        return events.select("*", *[F.lit(None).cast(rules.schema[c].dataType).alias(c) for c in rule_cols])
    width = max(1, math.ceil((stats["hi"] - stats["lo"] + 1) / n))
    # validity of each rule: [its time, next rule's time); the next rule is the
    # smallest later (time, order), a reverse scan that stays parallel
    staged = rules.select(*rule_cols, F.col(rule_ts).alias("_tm_from"),
                          F.col(rule_order).alias("_tm_ord"))
    inp = order_input(staged, ["_tm_from", "_tm_ord"])
    later = prefix_scan(inp, [], [Agg("_tm_next", "min", F.struct("_tm_from", "_tm_ord"))],
                        inclusive=False, descending=True)
    valid = (later.select(*rule_cols, "_tm_from", F.col("_tm_next._tm_from").alias("_tm_to"))
             .where(F.col("_tm_to").isNull() | (F.col("_tm_to") > F.col("_tm_from"))))
    last_b = floor_div(F.lit(stats["hi"]), width)
    first_b = floor_div(F.lit(stats["lo"]), width)
    to_b = F.when(F.col("_tm_to").isNull(), floor_div(F.col("_tm_from"), width)).otherwise(
        floor_div(F.col("_tm_to") - 1, width))
    spread = valid.withColumn("_tm_b", F.explode(F.sequence(floor_div(F.col("_tm_from"), width), to_b)))
    if n <= BROADCAST_ROWS // 2:
        spread = F.broadcast(spread)
    ev_b = F.least(F.greatest(floor_div(F.col(event_ts), width), first_b), last_b)
    ev = events.withColumn("_tm_b", ev_b)
    cond = ((ev["_tm_b"] == spread["_tm_b"]) & (ev[event_ts] >= spread["_tm_from"])
            & (spread["_tm_to"].isNull() | (ev[event_ts] < spread["_tm_to"])))
    joined = ev.join(spread, on=cond, how="left")
    return joined.drop("_tm_b", "_tm_from", "_tm_to")


def _term_chunks(terms: DataFrame, term: str, max_terms: int) -> tuple[DataFrame, int]:
    """The distinct terms as arrays of about ``max_terms`` each, and their number."""
    distinct = terms.select(F.col(term).alias("_tm_term")).distinct()
    n = distinct.count()
    chunks = max(1, math.ceil(n / max_terms))
    return (distinct.groupBy(F.pmod(F.xxhash64("_tm_term"), F.lit(chunks)).alias("_tm_chunk"))
            .agg(F.collect_list("_tm_term").alias("_tm_terms"))), chunks


def contains_any(df: DataFrame, text: str, terms: DataFrame, term: str, key: list[str],
                 name: str = "matched", max_terms: int = 100_000, native_terms: int = 500) -> DataFrame:
    """Flag rows whose ``text`` contains at least one term as a case-sensitive
    substring (false for a null text).

    Up to ``native_terms`` distinct terms are each searched for with native string search.  Up to
    ``max_terms`` are searched for in one pass over each text (``tidemark.operators.terms``).  A longer list is
    split into several such arrays; each text is sent to every array, none of which is
    broadcast, and the flags are combined per row by ``key``, which must identify a
    row uniquely.
    """
    chunks, n_chunks = _term_chunks(terms, term, max_terms)
    probe = F.coalesce(F.exists(F.col("_tm_terms"), lambda t: F.col(text).contains(t)),
                       F.lit(False))
    if n_chunks <= 1:
        if (listed := chunks.select(F.size("_tm_terms"), "_tm_terms").first()) and listed[0] > native_terms:
            return flag_texts(df, text, list(listed[1]), name)
        one = F.broadcast(chunks.select(F.lit(0).alias("_tm_k"), "_tm_terms"))
        flagged = (df.withColumn("_tm_k", F.lit(0)).join(one, on="_tm_k", how="left")
                   .withColumn(name, F.coalesce(probe, F.lit(False)) & F.col(text).isNotNull()))
        return flagged.drop("_tm_k", "_tm_terms")
    salts = F.lit(32)
    spread = chunks.withColumn("_tm_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    ids = df.select(*key, text, F.pmod(F.xxhash64(text), salts).cast("int").alias("_tm_salt"),
                    F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1)).cast("array<bigint>")).alias("_tm_chunk"))
    per_chunk = (ids.join(spread, on=["_tm_chunk", "_tm_salt"])
                 .groupBy(*key).agg(F.max(probe).alias(name)))
    return df.join(per_chunk, on=key, how="left").withColumn(
        name, F.coalesce(F.col(name), F.lit(False)) & F.col(text).isNotNull())


def mark_unlisted(df: DataFrame, text: str, terms: DataFrame, term: str, key: list[str],
                  prefix: str = "!!!", max_terms: int = 100_000) -> DataFrame:
    """Keep every row; a text that contains none of the terms gets ``prefix``.

    Adds ``matched`` and ``marked`` (null for a null text).  ``key`` identifies
    a row uniquely.
    """
    flagged = contains_any(df, text, terms, term, key, "matched", max_terms)
    return flagged.withColumn("marked", F.when(F.col("matched"), F.col(text))
                              .otherwise(F.concat(F.lit(prefix), F.col(text))))


def append_side_text(df: DataFrame, text: str, side: DataFrame, side_text: str,
                     name: str = "enriched") -> DataFrame:
    """Append the side text to ``text`` on every row.

    ``side`` is a small side file read whole; further rows are appended in their
    order as text.  It is broadcast once to every task; one of more than ``SIDE_BYTES`` raises an error.
    """
    size = side.agg(F.sum(F.octet_length(side_text))).first()[0] or 0
    if size > SIDE_BYTES:
        raise ValueError(f"a side text of {size} bytes is too large to append to every row; the limit is {SIDE_BYTES}")
    whole = F.array_join(F.sort_array(F.collect_list(side_text)), "")
    one = F.broadcast(side.agg(whole.alias("_tm_side")).withColumn("_tm_k", F.lit(0)))
    return (df.withColumn("_tm_k", F.lit(0)).join(one, on="_tm_k", how="left")
            .withColumn(name, F.concat(F.col(text), F.coalesce(F.col("_tm_side"), F.lit(""))))
            .drop("_tm_k", "_tm_side"))


def read_side_file(spark, path: str) -> DataFrame:
    """A small side file as one row: its lines joined with no separator."""
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.regexp_replace(F.concat_ws("", F.collect_list("value")),
                                         "\r?\n", "").alias("side_text"))


def lateral_split(df: DataFrame, text: str, tokens: Column, outer: bool = False) -> DataFrame:
    """Join each row to the ``(pos, word)`` rows a splitter makes from it.

    ``outer`` keeps rows that give no words, with null position and word.
    """
    gen = F.posexplode_outer(tokens) if outer else F.posexplode(tokens)
    return df.select("*", gen.alias("pos", "word"))
