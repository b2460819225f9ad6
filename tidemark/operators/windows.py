"""Time windows on epoch-millisecond or timestamp columns.

Windows are ``[start, end)`` and aligned to the epoch; empty windows emit
nothing.  Window bounds are computed with integer arithmetic, so the grouping
key is a plain long that hashes and sorts cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import align_ms, floor_div, ms_to_timestamp
from tidemark.operators._order import ordered, reuse
from tidemark.plans.scan import BUCKET, Agg, prefix_scan, spread


def with_tumbling(df: DataFrame, ts_ms: str, size_ms: int,
                  start: str = "window_start_ms") -> DataFrame:
    """Add the start of the tumbling window holding ``ts_ms``."""
    return df.withColumn(start, align_ms(F.col(ts_ms), size_ms))


def tumbling_aggregate(df: DataFrame, keys: list[str], ts_ms: str, size_ms: int,
                       aggs: list[Column], with_end: bool = False) -> DataFrame:
    """Group by key and tumbling window; ``window_start`` (and ``window_end``) as
    timestamps, then the aggregates."""
    out = with_tumbling(df, ts_ms, size_ms, "_tm_ws").groupBy(*keys, "_tm_ws").agg(*aggs)
    bounds = [ms_to_timestamp(F.col("_tm_ws")).alias("window_start")]
    if with_end:
        bounds.append(ms_to_timestamp(F.col("_tm_ws") + size_ms).alias("window_end"))
    return out.select(*keys, *bounds, *[c for c in out.columns if c not in (*keys, "_tm_ws")])


def sliding_aggregate(df: DataFrame, keys: list[str], ts_ms: str, size_ms: int, slide_ms: int,
                      aggs: list[Column]) -> DataFrame:
    """Group by key and sliding window of ``size_ms`` starting every ``slide_ms``.

    Each row is copied to the ``ceil(size / slide)`` windows that hold it.  Copies of a large
    input are dealt to tasks of a bounded size before they are grouped.
    """
    per_row = -(-size_ms // slide_ms)
    last_start = align_ms(F.col(ts_ms), slide_ms)
    # the window count per row is known when planning, so the starts are plain
    # expressions that stay inside whole-stage code generation
    starts = F.array(*[last_start - F.lit(i * slide_ms) for i in range(per_row)])
    exploded = df.withColumn("_tm_ws", F.explode(starts)).where(
        F.col(ts_ms) < F.col("_tm_ws") + size_ms)
    exploded = spread(exploded, [*keys, "_tm_ws"], df.count() * per_row)
    out = exploded.groupBy(*keys, "_tm_ws").agg(*aggs)
    return out.select(*keys, ms_to_timestamp(F.col("_tm_ws")).alias("window_start"),
                      ms_to_timestamp(F.col("_tm_ws") + size_ms).alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "_tm_ws")])


def session_ids(df: DataFrame, keys: list[str], time_col: str, gap: int,
                tiebreak: list[str] = (), name: str = "session_no") -> DataFrame:
    """Number each key's sessions: a session is a maximal run in which each row
    follows the previous one by at most ``gap`` (in the units of ``time_col``,
    a numeric column).  Rows exactly ``gap`` apart share a session."""
    inp = ordered(df, [time_col, *tiebreak])
    prev = prefix_scan(inp, keys, [Agg("_tm_prev", "max", F.col(time_col))], inclusive=False)
    flagged = prev.withColumn("_tm_new", (F.col("_tm_prev").isNull()
                                          | (F.col(time_col) - F.col("_tm_prev") > gap)).cast("int"))
    numbered = prefix_scan(reuse(flagged, inp), keys, [Agg(name, "sum", F.col("_tm_new"))])
    return numbered.drop("_tm_prev", "_tm_new", BUCKET)


def session_aggregate(df: DataFrame, keys: list[str], time_col: str, gap: int,
                      aggs: list[Column], tiebreak: list[str] = ()) -> DataFrame:
    """Group each key's rows into gap-separated sessions and aggregate them.

    Output: keys, ``session_start`` = first time, ``session_end`` = last time
    plus ``gap`` (both in the units of ``time_col``), then the aggregates.
    """
    numbered = session_ids(df, keys, time_col, gap, tiebreak, "_tm_sess")
    out = numbered.groupBy(*keys, "_tm_sess").agg(
        F.min(time_col).alias("session_start"),
        (F.max(time_col) + gap).alias("session_end"), *aggs)
    return out.drop("_tm_sess")


def time_weighted_mean(df: DataFrame, keys: list[str], ts_ms: str, size_ms: int, order: list[str], value: str,
                       name: str, part_ms: int = 3_600_000) -> DataFrame:
    """Mean of ``value`` in each key's tumbling window, weighted by how long each value held.

    A row holds until the window's next later row, the last one until the window ends.  Of rows at one time only
    the last by ``order`` holds.  Output: keys, ``window_start_ms``, ``covered_ms`` from the first row to the
    window's end, and ``name``.  A window is cut into parts of ``part_ms``, so a busy key is spread over tasks;
    only one row per part is then needed to see how long each part's last row held.  Remove rows without a
    value first.
    """
    win = with_tumbling(df, ts_ms, size_ms)
    window = [*keys, "window_start_ms"]
    placed = win.withColumn("_tm_part", floor_div(F.col(ts_ms) - F.col("window_start_ms"), part_ms))
    in_part = Window.partitionBy(*window, "_tm_part").orderBy(ts_ms, *order)
    # rows that share their time with a later one hold for no time
    held = F.lead(ts_ms).over(in_part) - F.col(ts_ms)
    parts = placed.withColumn("_tm_held", held).groupBy(*window, "_tm_part").agg(
        F.min(ts_ms).alias("_tm_first"), F.coalesce(F.sum(F.col(value) * F.col("_tm_held")), F.lit(0)).alias("_tm_sum"),
        F.max(ts_ms).alias("_tm_last_at"), F.max(F.when(F.col("_tm_held").isNull(), F.col(value))).alias("_tm_last"))
    end = F.col("window_start_ms") + size_ms
    until = F.coalesce(F.lead("_tm_first").over(Window.partitionBy(*window).orderBy("_tm_part")), end)
    whole = F.col("_tm_sum") + F.col("_tm_last") * (until - F.col("_tm_last_at"))
    return (parts.withColumn("_tm_sum", whole).groupBy(*window)
            .agg((F.first("window_start_ms") + size_ms - F.min("_tm_first")).alias("covered_ms"), F.sum("_tm_sum").alias("_tm_sum"))
            .select(*window, "covered_ms", (F.col("_tm_sum") / F.col("covered_ms")).alias(name)))


def window_listing(df: DataFrame, keys: list[str], ts_ms: str, size_ms: int,
                   order: list[str]) -> DataFrame:
    """Hand each key's tumbling window to a re-emitting window function: every
    row with its window bounds, 1-based ``position`` in ``order`` and
    ``window_rows``.  A window is at most ``size_ms`` of one key, so its
    partition stays bounded however hot the key."""
    win = with_tumbling(df, ts_ms, size_ms, "_tm_ws")
    part = Window.partitionBy(*keys, "_tm_ws")
    return win.select("*",
                      ms_to_timestamp(F.col("_tm_ws")).alias("window_start"),
                      ms_to_timestamp(F.col("_tm_ws") + size_ms).alias("window_end"),
                      F.row_number().over(part.orderBy(*order)).alias("position"),
                      F.count(F.lit(1)).over(part).alias("window_rows")).drop("_tm_ws")


def apply_window_function(df: DataFrame, keys: list[str], ts_ms: str, size_ms: int, fn,
                          schema: str) -> DataFrame:
    """Give a Python function the key, window bounds and all rows of each
    tumbling window, as ``fn(key: tuple, start_ms, end_ms, rows: pandas.DataFrame)``
    returning a pandas DataFrame of ``schema``.  Use the native operators above
    when the logic can be written with columns."""
    win = with_tumbling(df, ts_ms, size_ms, "_tm_ws")

    def run(key, pdf):
        start = int(key[-1])
        return fn(tuple(key[:-1]), start, start + size_ms, pdf.drop(columns=["_tm_ws"]))

    return win.groupBy(*keys, "_tm_ws").applyInPandas(run, schema)


from tidemark._ship import by_value

by_value(__name__)
