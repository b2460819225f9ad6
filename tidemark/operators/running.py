"""Running (per-row) keyed aggregates, emitted after every input row.

Each function takes the key columns and the columns that order a key's rows,
and adds its result to every row.  They run as segmented scans
(``tidemark.plans.scan``), so a hot key is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators._order import ordered
from tidemark.plans.scan import BUCKET, KEY, Agg, prefix_scan


def _cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str,
                name: str = "running_sum") -> DataFrame:
    """Sum of ``value`` over the key's rows up to and including each row."""
    inp = ordered(df, order)
    return prefix_scan(inp, keys, [Agg(name, "sum", F.col(value))]).drop(BUCKET)


def running_count(df: DataFrame, keys: list[str], order: list[str],
                  name: str = "count") -> DataFrame:
    """Number of the key's rows up to and including each row (1, 2, 3, ...)."""
    inp = ordered(df, order)
    return prefix_scan(inp, keys, [Agg(name, "count", F.lit(1))]).drop(BUCKET)


def running_extreme(df: DataFrame, keys: list[str], order: list[str], value: str, kind: str,
                    name: str, keep_first: list[str] = ()) -> DataFrame:
    """Running ``max`` or ``min`` of one field.

    Only the aggregated field changes: the fields named in ``keep_first`` are
    reported as ``first_<field>`` from the key's first row.
    """
    inp = ordered(df, order)
    first = F.struct(*_cols(order), *[F.col(f).alias(f"f_{f}") for f in keep_first])
    out = prefix_scan(inp, keys, [Agg(name, kind, F.col(value)),
                                  Agg("_tm_first", "min", first)])
    return out.select("*", *[F.col(f"_tm_first.f_{f}").alias(f"first_{f}") for f in keep_first]
                      ).drop("_tm_first", BUCKET)


def running_max_by(df: DataFrame, keys: list[str], order: list[str], value: str,
                   payload: list[str], prefix: str = "best_") -> DataFrame:
    """The whole row with the largest ``value`` so far; on a tie the later row wins.

    Rows with a null ``value`` should be removed first.  Adds ``<prefix><field>``
    for ``value`` and each payload field.
    """
    inp = ordered(df, order)
    best = F.struct(F.col(value).alias("v"), *_cols(order),
                    *[F.col(f).alias(f"p_{f}") for f in payload])
    out = prefix_scan(inp, keys, [Agg("_tm_best", "max", best)])
    return out.select("*", F.col("_tm_best.v").alias(f"{prefix}{value}"),
                      *[F.col(f"_tm_best.p_{f}").alias(f"{prefix}{f}") for f in payload]
                      ).drop("_tm_best", BUCKET)


def running_fold(df: DataFrame, keys: list[str], order: list[str],
                 joins: dict[str, str] = None, sums: list[str] = (),
                 names: dict[str, str] = None) -> DataFrame:
    """Field-wise fold of a key's rows so far: text fields are joined with a
    per-field separator, numeric fields summed.

    ``joins`` maps a text field to its separator; ``names`` optionally renames
    outputs (default ``folded_<field>``).  The output of one row grows with the
    number of earlier rows of its key, so the total output is quadratic in the
    rows per key by definition of the fold.  Joining text is associative, so
    the fold is a segmented scan like the other running aggregates: text is
    joined within each order bucket and prefixed with the joined text of the
    key's earlier buckets.
    """
    joins = joins or {}
    names = names or {}
    out_name = {f: names.get(f, f"folded_{f}") for f in [*joins, *sums]}
    inp = ordered(df, order)
    local_w = (Window.partitionBy(*keys, BUCKET).orderBy(*inp.order)
               .rowsBetween(Window.unboundedPreceding, 0))
    local = {f: F.array_join(F.collect_list(F.col(f)).over(local_w), sep) for f, sep in joins.items()}
    local.update({f: F.sum(F.col(f).cast("bigint")).over(local_w) for f in sums})
    if inp.buckets <= 1:
        return inp.df.select("*", *[local[f].alias(out_name[f]) for f in out_name]).drop(BUCKET)

    # keys travel as one struct so that null keys group and join together
    keyed = inp.df.withColumn(KEY, F.struct(*keys))
    key_w = (Window.partitionBy(KEY, BUCKET).orderBy(*inp.order)
             .rowsBetween(Window.unboundedPreceding, 0))
    local = {f: F.array_join(F.collect_list(F.col(f)).over(key_w), sep) for f, sep in joins.items()}
    local.update({f: F.sum(F.col(f).cast("bigint")).over(key_w) for f in sums})
    base = keyed.select("*", *[local[f].alias(f"_tm_l_{f}") for f in out_name])
    ordered_vals = {f: F.transform(F.array_sort(F.collect_list(
        F.struct(*_cols(order), F.col(f).alias("_tm_v")))), lambda x: x["_tm_v"]) for f in joins}
    totals = keyed.groupBy(KEY, BUCKET).agg(
        F.count(F.lit(1)).alias("_tm_t_n"),
        *[F.array_join(ordered_vals[f], sep).alias(f"_tm_t_{f}") for f, sep in joins.items()],
        *[F.sum(F.col(f).cast("bigint")).alias(f"_tm_t_{f}") for f in sums])
    carry_w = (Window.partitionBy(KEY).orderBy(F.col(BUCKET))
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(
        KEY, BUCKET, F.sum("_tm_t_n").over(carry_w).alias("_tm_c_n"),
        *[F.array_join(F.collect_list(F.col(f"_tm_t_{f}")).over(carry_w), sep).alias(f"_tm_c_{f}")
          for f, sep in joins.items()],
        *[F.sum(F.col(f"_tm_t_{f}")).over(carry_w).alias(f"_tm_c_{f}") for f in sums])
    joined = base.join(carry, on=[KEY, BUCKET], how="left")
    earlier = F.coalesce(F.col("_tm_c_n"), F.lit(0)) > 0
    final = [F.when(earlier, F.concat(F.col(f"_tm_c_{f}"), F.lit(sep), F.col(f"_tm_l_{f}")))
             .otherwise(F.col(f"_tm_l_{f}")).alias(out_name[f]) for f, sep in joins.items()]
    final += [(F.coalesce(F.col(f"_tm_c_{f}"), F.lit(0)) + F.col(f"_tm_l_{f}")).alias(out_name[f])
              for f in sums]
    return joined.select(*df.columns, *final)


def retract_changelog(df: DataFrame, keys: list[str], order: list[str], value: str,
                      name: str = "total_sum") -> DataFrame:
    """A keyed running sum as a changelog of retractions and additions.

    The key's first row emits ``(change 0, is_add true, sum)``.  A later row
    emits ``(0, false, old sum)`` and ``(1, true, new sum)``, or nothing when
    the sum is unchanged.  Output: the input row's columns plus ``change``,
    ``is_add`` and ``name``.
    """
    inp = ordered(df, order)
    scanned = prefix_scan(inp, keys, [Agg("_tm_before", "sum", F.col(value)),
                                      Agg("_tm_seen", "count", F.lit(1))],
                          inclusive=False).drop(BUCKET)
    after = F.coalesce(F.col("_tm_before"), F.lit(0)) + F.col(value)
    first = F.col("_tm_seen") == 0
    changes = F.when(first, F.array(F.struct(F.lit(0).alias("change"), F.lit(True).alias("is_add"),
                                             after.alias(name))))
    changes = changes.when(F.col(value) != 0, F.array(
        F.struct(F.lit(0).alias("change"), F.lit(False).alias("is_add"),
                 F.col("_tm_before").alias(name)),
        F.struct(F.lit(1).alias("change"), F.lit(True).alias("is_add"), after.alias(name))))
    base = [c for c in df.columns]
    return (scanned.select(*base, F.explode(changes).alias("_tm_c"))
            .select(*base, "_tm_c.*"))
