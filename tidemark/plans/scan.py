"""Running aggregates over an ordered input, planned as segmented parallel scans.

A running aggregate "per key in arrival order" is naturally written as a window
function partitioned by the key.  That puts every row of a key in one task, and
a global order (a watermark over all sensors) puts the whole table in one task.
Hot keys holding a large share of all rows then bound the job by one core.

Here the ordered input is first cut into *order buckets*: contiguous ranges of
the leading order column of about equal size, found by range
partitioning a sample of that column.  An associative aggregate (max, min, sum, count;
arg-max and last-value reduce to max over a struct) is then computed

1. locally, as a window partitioned by ``(key, bucket)``;
2. per ``(key, bucket)`` as a total, a small grouped aggregate;
3. as a carry: the aggregate of all earlier buckets of the key, a window over
   the totals table, which has at most one row per key and bucket;
4. joined back on ``(key, bucket)`` and combined with the local value.

When the whole input fits in one bucket the carry is skipped and the plan is a
single window.  No step holds more than one bucket of one key in a task, so
any key, however hot, is spread over as many tasks as there are buckets.

Bounded look-back and look-ahead (the previous k rows of a key) are plain ``lag``
and ``lead`` within a bucket.  Only the few rows at a bucket's edges look further:
they are copied to the row numbers of the key that need them and grouped by
``(key, row number)``, so every group has at most k + 1 rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_tm_bucket"
KEY = "_tm_key"
WHOLE = -1  # the bucket of keys that are not cut
# Rows per bucket; inputs of at most this many rows take a single bucket.
ROWS_PER_BUCKET_CONF = "tidemark.scan.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Rows sampled per bucket to find the bounds between buckets.
SAMPLE_PER_BUCKET = 1_000
# Largest carry table (one row per bucket) that a global scan broadcasts; beyond
# it Spark chooses the join.
BROADCAST_BUCKETS = 200_000


@dataclass
class OrderedInput:
    """A DataFrame with its order bucket column and the number of buckets, and of rows if they were counted."""
    df: DataFrame
    order: list[Column]
    buckets: int
    descending_order: list[Column] = field(default_factory=list)
    lead: Column | None = None
    rows: int | None = None


@dataclass
class Agg:
    """One running aggregate: ``kind`` is max, min, sum or count of ``value``."""
    name: str
    kind: str
    value: Column


def rows_per_bucket(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, "0") or 0) or DEFAULT_ROWS_PER_BUCKET


def spread(df: DataFrame, keys: list[str], rows: int | None = None) -> DataFrame:
    """Deal ``df`` by ``keys`` to so many tasks that each gets at most about one bucket of rows.

    Aggregates and windows by ``keys`` then need no more memory a task as the input grows,
    whatever the number of shuffle partitions.  ``rows`` is the size of ``df``, counted if
    not given.  An input of at most one bucket stays as it is.
    """
    parts = math.ceil((df.count() if rows is None else rows) / rows_per_bucket(df))
    if parts <= 1:
        return df
    return df.repartition(max(parts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def bucket_bounds(df: DataFrame, key: Column, rows_per: int | None = None, rows: int | None = None) -> list[float]:
    """Where to cut ``df`` by ``key`` into buckets of about ``rows_per`` rows.

    The rows are counted if their number ``rows`` is not given.  If they need more than one bucket, Spark range-partitions a
    sample of the key into that many parts, and each part's smallest value is a
    bound.  Bounds only decide which task handles a row, never a result.
    """
    per = rows_per or rows_per_bucket(df)
    keys = df.select(key.alias("k"))
    rows = keys.count() if rows is None else rows
    wanted = math.ceil(rows / per)
    if wanted <= 1:
        return []
    # range partitioning reads its input twice; the sample is small, so it is kept meanwhile
    sample = keys.sample(min(1.0, wanted * SAMPLE_PER_BUCKET / rows), seed=1).where("k IS NOT NULL").persist()
    try:
        parts = sample.repartitionByRange(wanted, "k").groupBy(F.spark_partition_id()).agg(F.min("k"))
        return sorted({r[1] for r in parts.collect()})[1:]
    finally:
        sample.unpersist()


def _numeric(col: Column, is_timestamp: bool) -> Column:
    return F.unix_micros(col) if is_timestamp else col


def order_input(df: DataFrame, order: list[str | Column], lead_is_timestamp: bool = False,
                rows_per: int | None = None, keys: list[str] | None = None) -> OrderedInput:
    """Attach order buckets to ``df``.

    ``order`` lists columns that give the processing order; buckets are ranges
    of the first one, so rows equal in it always share a bucket.  With ``keys``, for scans
    by these keys only, keys of at most one bucket of rows stay whole, in bucket ``WHOLE``.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    desc = [c.desc() for c in cols]
    asc = [c.asc() for c in cols]
    key = _numeric(cols[0], lead_is_timestamp).cast("double")
    if keys:
        per = rows_per or rows_per_bucket(df)
        sizes = df.groupBy(F.struct(*keys).alias(KEY)).agg(F.count(F.lit(1)).alias("_tm_rows"))
        # large keys are as few as buckets; kept here, they are not counted again wherever ``df`` is read
        is_large = F.col("_tm_rows") > per
        rows, large_rows, large = sizes.agg(F.sum("_tm_rows"), F.sum(F.when(is_large, F.col("_tm_rows"))),
                                            F.collect_list(F.when(is_large, F.col(KEY)))).first()
        if not large:
            return OrderedInput(spread(df, keys, rows or 0).withColumn(BUCKET, F.lit(WHOLE)), asc, 1, desc, cols[0])
        schema = sizes.select(KEY, F.lit(True).alias("_tm_large")).schema
        large = F.broadcast(df.sparkSession.createDataFrame([(k, True) for k in large], schema))
        df = df.withColumn(KEY, F.struct(*keys)).join(large, KEY, "left").drop(KEY)
        splits = bucket_bounds(df.where("_tm_large"), key, rows_per, large_rows)
    else:
        splits = bucket_bounds(df, key, rows_per)
        if not splits:
            return OrderedInput(df.withColumn(BUCKET, F.lit(0)), asc, 1, desc, cols[0])
    from pyspark.ml.feature import Bucketizer

    tmp = "_tm_bucket_key"
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol=tmp,
                            outputCol=BUCKET, handleInvalid="keep")
    out = (bucketizer.transform(df.withColumn(tmp, F.coalesce(key, F.lit(-math.inf))))
           .withColumn(BUCKET, F.col(BUCKET).cast("int")).drop(tmp))
    if keys:
        out = out.withColumn(BUCKET, F.when(F.col("_tm_large"), F.col(BUCKET)).otherwise(WHOLE)).drop("_tm_large")
        return OrderedInput(out, asc, len(splits) + 2, desc, cols[0], rows)
    return OrderedInput(out, asc, len(splits) + 1, desc, cols[0])


_LOCAL = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}
_CARRY = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    # sum: null only when both parts saw no value
    return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
        F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0)))


def prefix_scan(inp: OrderedInput, keys: list[str], aggs: list[Agg], *,
                inclusive: bool = True, descending: bool = False) -> DataFrame:
    """Add one column per ``Agg``: its value over the key's rows up to each row.

    ``inclusive`` includes the row itself; otherwise only strictly earlier rows
    count.  ``descending`` scans in reverse order, i.e. over later rows.
    Ties in the order keep their (arbitrary) physical order, as in a window.
    """
    df = inp.df
    order = inp.descending_order if descending else inp.order
    end = 0 if inclusive else -1
    local_w = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, end))
    if inp.buckets <= 1:
        out = df.select("*", *[_LOCAL[a.kind](a.value).over(local_w).alias(a.name) for a in aggs])
        if not keys and inp.lead is not None:
            # a one-bucket global scan runs in a single partition, which would
            # also hold every later operator; spread its output again
            out = out.repartition(inp.lead)
        return out

    # keys travel as one struct: it groups null keys together like a window does,
    # and joins them too, while window, totals and join share one partitioning
    key = [F.struct(*keys).alias(KEY)] if keys else []
    kcol = [KEY] if keys else []
    # without keys, each bucket has a task of its own, whatever the number of shuffle partitions
    keyed = df.select("*", *key) if keys else df.repartitionById(inp.buckets, F.col(BUCKET))
    local_w = (Window.partitionBy(*kcol, BUCKET).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, end))
    local = keyed.select("*", *[_LOCAL[a.kind](a.value).over(local_w).alias(f"_l_{a.name}")
                                for a in aggs])
    # without keys, each task sums up its rows before they are dealt, so only a few rows travel
    totals = (keyed if keys else df).groupBy(*kcol, BUCKET).agg(
        *[_LOCAL[a.kind](a.value).alias(f"_t_{a.name}") for a in aggs])
    bucket_order = F.col(BUCKET).desc() if descending else F.col(BUCKET).asc()
    carry_w = (Window.partitionBy(*kcol).orderBy(bucket_order)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*kcol, BUCKET, *[_CARRY[a.kind](F.col(f"_t_{a.name}")).over(carry_w)
                                           .alias(f"_c_{a.name}") for a in aggs])
    if not keys and inp.buckets <= BROADCAST_BUCKETS:
        carry = F.broadcast(carry)
    joined = local.join(carry, on=[*kcol, BUCKET], how="left")
    out = joined.select("*", *[_combine(a.kind, F.col(f"_c_{a.name}"), F.col(f"_l_{a.name}"))
                               .alias(a.name) for a in aggs])
    return out.drop(*kcol, *[f"_l_{a.name}" for a in aggs], *[f"_c_{a.name}" for a in aggs])


def row_numbers(inp: OrderedInput, keys: list[str], name: str = "rn") -> DataFrame:
    """Exact 1-based position of each row within its key, in order."""
    return prefix_scan(inp, keys, [Agg(name, "count", F.lit(1))])


def _prefix(offset: int) -> str:
    if offset == 0:
        return ""
    return f"prev{offset}_" if offset > 0 else f"next{-offset}_"


def neighbors(inp: OrderedInput, keys: list[str], fields: list[str], lags: list[int] = (),
              leads: list[int] = (), rn: str = "rn") -> DataFrame:
    """One row per input row with the fields of the rows ``lags`` before and
    ``leads`` after it within its key.

    Output columns: ``keys``, ``rn``, each field, and for every offset the
    fields prefixed ``prev{k}_`` or ``next{k}_`` plus a ``…present`` flag that
    tells a missing neighbour from a null field.
    """
    offsets = [0, *lags, *[-k for k in leads]]
    bucket = Window.partitionBy(*keys, BUCKET)

    def beside(number: Column, w: Window) -> list[Column]:
        """A row with its neighbours in the same bucket."""
        cols = [*[F.col(k) for k in keys], number.alias(rn), *[F.col(f) for f in fields], F.lit(True).alias("present")]
        for o in offsets[1:]:
            fn = F.lag if o > 0 else F.lead
            cols += [fn(F.col(f), abs(o)).over(w).alias(_prefix(o) + f) for f in fields]
            cols.append(F.coalesce(fn(F.lit(True), abs(o)).over(w), F.lit(False))
                        .alias(_prefix(o) + "present"))
        return cols

    if inp.buckets <= 1:
        w = bucket.orderBy(*inp.order)
        return inp.df.select(*beside(F.row_number().over(w).cast("bigint"), w))

    back, ahead = max(lags, default=0), max(leads, default=0)
    reach = back + ahead
    numbered = row_numbers(inp, keys, rn)
    w = bucket.orderBy(rn)  # ties keep the order that they were numbered in
    placed = numbered.select(*beside(F.col(rn), w), F.row_number().over(w).alias("_tm_at"),
                             F.count(F.lit(1)).over(bucket).alias("_tm_size"))
    # rows from the start and to the end of the bucket, the row itself included
    start, end = F.col("_tm_at"), F.col("_tm_size") - F.col("_tm_at") + 1
    inner = (start > back) & (end > ahead)
    edge = placed.where((start <= reach) | (end <= reach))
    copies = (edge.select(*keys, rn, *fields, (~inner).alias("_tm_edge"))
              .withColumn("_tm_off", F.explode(F.array(*[F.lit(o) for o in offsets])))
              .withColumn("_tm_target", F.col(rn) + F.col("_tm_off")))
    # each (key, row number) gathers at most len(offsets) rows, so collecting
    # them is bounded and runs as a hash-based object aggregate
    entry = F.struct(F.col("_tm_off").alias("o"), F.col("_tm_edge").alias("_tm_edge"), *[F.col(f) for f in fields])
    grouped = copies.groupBy(*keys, "_tm_target").agg(F.collect_list(entry).alias("_tm_rows"))

    def at(o: int):
        return F.filter(F.col("_tm_rows"), lambda x: x["o"] == o)

    own = grouped.where(F.get(at(0), 0)["_tm_edge"]).withColumnRenamed("_tm_target", rn)
    cols = [*[F.col(k) for k in keys], F.col(rn), *[F.get(at(0), 0)[f].alias(f) for f in fields],
            F.lit(True).alias("present")]
    for o in offsets[1:]:
        cols += [F.get(at(o), 0)[f].alias(_prefix(o) + f) for f in fields]
        cols.append((F.size(at(o)) > 0).alias(_prefix(o) + "present"))
    return placed.where(inner).drop("_tm_at", "_tm_size").unionByName(own.select(*cols))
