"""Count windows: windows of a fixed number of a key's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators._order import ordered
from tidemark.plans.scan import BUCKET, row_numbers


def count_window(df: DataFrame, keys: list[str], order: list[str], value: str, size: int,
                 last_fields: list[str] = ()) -> DataFrame:
    """Sum of ``value`` for each full group of ``size`` consecutive rows per key.

    Rows ``1..size`` form group 1, and so on; an incomplete tail emits nothing.
    Output: keys, ``group_no``, ``last_<field>`` of the group's last row, and
    ``<value>_sum``.
    """
    inp = ordered(df, order)
    numbered = row_numbers(inp, keys, "_tm_rn").drop(BUCKET)
    grouped = numbered.withColumn("group_no", F.floor((F.col("_tm_rn") - 1) / size) + 1)
    last = F.max_by(F.struct(*[F.col(f).alias(f) for f in last_fields]), F.col("_tm_rn")) \
        if last_fields else None
    aggs = [F.count(F.lit(1)).alias("_tm_n"), F.sum(value).alias(f"{value}_sum")]
    if last is not None:
        aggs.append(last.alias("_tm_last"))
    out = grouped.groupBy(*keys, "group_no").agg(*aggs).where(F.col("_tm_n") == size)
    return out.select(*keys, F.col("group_no").cast("bigint"),
                      *[F.col(f"_tm_last.{f}").alias(f"last_{f}") for f in last_fields],
                      f"{value}_sum")


def sliding_count_window(df: DataFrame, keys: list[str], order: list[str], value: str,
                         size: int, slide: int, carry: list[str] = ()) -> DataFrame:
    """On every ``slide``-th row of a key, the sum of its last ``size`` rows or fewer.

    Output: keys, the emitting row's ``carry`` fields, ``rows`` summed and
    ``<value>_sum``.  Leading windows are short, as in ``(5, 2)``: 2, 4, 5, 5, ...
    """
    inp = ordered(df, order)
    if inp.buckets <= 1:
        w = Window.partitionBy(*keys).orderBy(*inp.order)
        frame = w.rowsBetween(-(size - 1), 0)
        out = inp.df.select(*keys, *carry, F.row_number().over(w).alias("_tm_rn"),
                            F.count(F.lit(1)).over(frame).alias("rows"),
                            F.sum(value).over(frame).alias(f"{value}_sum"))
        return (out.where(F.col("_tm_rn") % slide == 0)
                .select(*keys, *carry, F.col("rows").cast("int"), f"{value}_sum"))
    numbered = row_numbers(inp, keys, "_tm_rn").drop(BUCKET)
    # copy each row to the emitting rows whose window holds it
    copies = (numbered.select(*keys, *carry, value, "_tm_rn")
              .withColumn("_tm_off", F.explode(F.sequence(F.lit(0), F.lit(size - 1))))
              .withColumn("_tm_target", F.col("_tm_rn") + F.col("_tm_off"))
              .where(F.col("_tm_target") % slide == 0))
    own = F.col("_tm_off") == 0
    grouped = copies.groupBy(*keys, "_tm_target").agg(
        F.max(own).alias("_tm_own"),
        *[F.first(F.when(own, F.col(c)), ignorenulls=True).alias(c) for c in carry],
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.sum(value).alias(f"{value}_sum"))
    return grouped.where(F.col("_tm_own")).select(*keys, *carry, "rows", f"{value}_sum")
