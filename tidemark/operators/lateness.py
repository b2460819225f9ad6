"""Watermarks, late-data routing and allowed lateness over an arrival order.

A watermark here is global: it follows the largest event time of *all* rows
that arrived earlier, across every key.  It is computed as a global prefix
maximum (``tidemark.plans.scan``): per arrival-range bucket maxima, a carry
over buckets, and a window inside each bucket, so no task holds more than one
bucket of rows.  Each row is judged against the watermark in force just
before it arrives, which is what a streaming engine does row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import align_ms
from tidemark.operators._order import ordered, reuse
from tidemark.plans.scan import BUCKET, Agg, prefix_scan

ON_TIME, UPDATE, EXPIRED = "on_time", "update", "expired"


def max_before(df: DataFrame, arrival: list[str], ts_ms: str,
               name: str = "max_before_ms") -> DataFrame:
    """Largest ``ts_ms`` among all rows that arrived strictly earlier (null for
    the first row)."""
    inp = ordered(df, arrival)
    return prefix_scan(inp, [], [Agg(name, "max", F.col(ts_ms))], inclusive=False).drop(BUCKET)


def with_watermark_before(df: DataFrame, arrival: list[str], ts_ms: str, delay_ms: int = 0,
                          extra_ms: int = 1, name: str = "watermark_ms") -> DataFrame:
    """The bounded-out-of-orderness watermark before each row:
    ``max earlier ts - delay - extra`` (``extra`` 1 ms as built-in strategies
    do, 0 for hand-written ones); null before the first row."""
    out = max_before(df, arrival, ts_ms, "_tm_mb")
    return out.withColumn(name, F.col("_tm_mb") - F.lit(delay_ms + extra_ms)).drop("_tm_mb")


def split_late(df: DataFrame, arrival: list[str], ts_ms: str, delay_ms: int = 0,
               name: str = "is_late") -> DataFrame:
    """Flag rows whose event time is below the watermark in force at arrival.

    Use ``where(~is_late)`` for the main output and ``where(is_late)`` for the
    side output; both keep the whole row.
    """
    out = with_watermark_before(df, arrival, ts_ms, delay_ms, 1, "_tm_wm")
    return out.withColumn(name, F.coalesce(F.col(ts_ms) < F.col("_tm_wm"), F.lit(False))
                          ).drop("_tm_wm")


def punctuated_watermark(df: DataFrame, arrival: list[str], ts_ms: str, is_marker: Column,
                         delay_ms: int, name: str = "watermark_ms") -> DataFrame:
    """Watermark published only by marker rows.

    Every row raises the running maximum of ``ts_ms``; after a marker row the
    watermark becomes that maximum (including the marker) minus ``delay_ms``.
    ``name`` holds the watermark in force before each row, null until the first
    marker.  It never falls, because the running maximum never falls.
    """
    inp = ordered(df, arrival)
    seen = prefix_scan(inp, [], [Agg("_tm_max", "max", F.col(ts_ms))], inclusive=True)
    published = seen.withColumn("_tm_pub", F.when(is_marker, F.col("_tm_max") - F.lit(delay_ms)))
    out = prefix_scan(reuse(published, inp), [], [Agg(name, "max", F.col("_tm_pub"))],
                      inclusive=False)
    return out.drop("_tm_max", "_tm_pub", BUCKET)


def lateness_class(df: DataFrame, arrival: list[str], ts_ms: str, size_ms: int, delay_ms: int,
                   lateness_ms: int, extra_ms: int = 1, name: str = "lateness") -> DataFrame:
    """Classify each row against its tumbling window and the watermark before it.

    With ``wm`` that watermark and ``end`` the window end, a row is ``on_time``
    when there is no watermark or ``wm < end - 1``, ``update`` when
    ``wm < end - 1 + lateness``, else ``expired``.  Adds ``window_start_ms``.
    """
    out = with_watermark_before(df, arrival, ts_ms, delay_ms, extra_ms, "_tm_wm")
    out = out.withColumn("window_start_ms", align_ms(F.col(ts_ms), size_ms))
    end = F.col("window_start_ms") + F.lit(size_ms)
    wm = F.col("_tm_wm")
    cls = (F.when(wm.isNull() | (wm < end - 1), F.lit(ON_TIME))
           .when(wm < end - 1 + F.lit(lateness_ms), F.lit(UPDATE))
           .otherwise(F.lit(EXPIRED)))
    return out.withColumn(name, cls).drop("_tm_wm")


def window_firings(classified: DataFrame, keys: list[str], arrival: list[str],
                   lateness: str = "lateness") -> DataFrame:
    """Firings of each key's window under allowed lateness.

    All ``on_time`` rows form the first firing; every ``update`` row fires again
    with the count including it; ``expired`` rows are ignored.  A window with no
    ``on_time`` rows fires first on its first ``update`` row.  Output: keys,
    ``window_start_ms``, ``firing`` (1, 2, ...), ``row_count``, ``is_update``.

    One window pass per key and window (a bounded partition) numbers the rows;
    the first on-time row carries the opening firing.
    """
    wkeys = [*keys, "window_start_ms"]
    part = Window.partitionBy(*wkeys)
    run = part.orderBy(*[F.col(c) for c in arrival]).rowsBetween(Window.unboundedPreceding, 0)
    on_time = F.col(lateness) == ON_TIME
    update = F.col(lateness) == UPDATE
    marked = classified.where(F.col(lateness) != EXPIRED).select(
        *wkeys, lateness,
        F.count(F.when(on_time, 1)).over(part).alias("_tm_n0"),
        F.count(F.when(on_time, 1)).over(run).alias("_tm_seen"),
        F.count(F.when(update, 1)).over(run).alias("_tm_k"))
    opening = on_time & (F.col("_tm_seen") == 1)
    has_open = (F.col("_tm_n0") > 0).cast("int")
    fired = marked.where(opening | update).select(
        *wkeys,
        F.when(opening, F.lit(1)).otherwise(F.col("_tm_k") + has_open).cast("int").alias("firing"),
        F.when(opening, F.col("_tm_n0")).otherwise(F.col("_tm_n0") + F.col("_tm_k"))
        .cast("bigint").alias("row_count"))
    return fired.withColumn("is_update", F.col("firing") > 1)
