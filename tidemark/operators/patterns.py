"""Event-sequence patterns over each key's rows in order.

Patterns are expressed with bounded look-back and look-ahead and with reverse
scans, all of which stay parallel for hot keys (``tidemark.plans.scan``):

* ``strict_sequence``: k stages on k directly consecutive rows (``next``).
* ``first_following``: the first later row that matches (``followedBy``).
* ``repeats``: runs of ``lo..hi`` matching rows, other rows skipped (``times``).
* ``optional_previous``: a stage that may be absent (``optional``).

A stage is a boolean ``Column``; ``|`` of two conditions is an ``or`` stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators._order import ordered
from tidemark.plans.scan import Agg, neighbors, prefix_scan


def strict_sequence(df: DataFrame, keys: list[str], order: list[str], stages: list[Column],
                    fields: list[str], within: tuple[str, object] | None = None) -> DataFrame:
    """Matches of ``len(stages)`` directly consecutive rows, row ``i`` of the
    match satisfying ``stages[i]``; any other row in between breaks a match,
    and matches overlap.

    Output: keys and, for each stage ``i``, its fields as ``s{i}_<field>``.
    ``within=(time_field, limit)`` keeps matches whose last minus first time is
    strictly below ``limit`` (a number or a ``Column`` such as an interval);
    ``time_field`` must be one of ``fields``.
    """
    k = len(stages)
    flags = [f"_tm_s{i}" for i in range(k)]
    staged = df.select(*keys, *order, *[c for c in fields if c not in (*keys, *order)],
                       *[s.alias(f) for s, f in zip(stages, flags)])
    carried = list(dict.fromkeys([*fields, *flags]))
    inp = ordered(staged, order)
    nb = neighbors(inp, keys, carried, lags=list(range(1, k)))

    def col(stage: int, name: str) -> Column:
        back = k - 1 - stage
        return F.col(name if back == 0 else f"prev{back}_{name}")

    cond = F.lit(True)
    for i in range(k):
        back = k - 1 - i
        present = F.lit(True) if back == 0 else F.col(f"prev{back}_present")
        cond = cond & present & F.coalesce(col(i, flags[i]), F.lit(False))
    if within is not None:
        time_field, limit = within
        span = col(k - 1, time_field) - col(0, time_field)
        cond = cond & (span < (limit if isinstance(limit, Column) else F.lit(limit)))
    return nb.where(cond).select(*keys, *[col(i, f).alias(f"s{i}_{f}")
                                          for i in range(k) for f in fields])


def first_following(df: DataFrame, keys: list[str], order: list[str], first: Column,
                    then: Column, fields: list[str]) -> DataFrame:
    """For each row matching ``first``, the first strictly later row of its key
    matching ``then``; rows in between are skipped and later matches ignored.

    Output: the ``first`` row's columns plus ``then_<field>`` for ``fields``
    (which must include ``order``).  Rows with no later match give no row.
    """
    inp = ordered(df.withColumn("_tm_first", first).withColumn("_tm_then", then), order)
    probe = F.when(F.col("_tm_then"), F.struct(*[F.col(c) for c in order],
                                                *[F.col(f).alias(f"f_{f}") for f in fields]))
    scanned = prefix_scan(inp, keys, [Agg("_tm_next", "min", probe)], inclusive=False,
                          descending=True)
    out = scanned.where(F.col("_tm_first") & F.col("_tm_next").isNotNull())
    return out.select(*df.columns, *[F.col(f"_tm_next.f_{f}").alias(f"then_{f}") for f in fields])


def repeats(df: DataFrame, keys: list[str], order: list[str], stage: Column, lo: int, hi: int,
            fields: list[str]) -> DataFrame:
    """Runs of ``lo`` to ``hi`` rows matching ``stage``, non-matching rows in
    between skipped; every length is emitted, starting at every matching row.

    Output: keys, ``length`` and the first and last rows' fields as
    ``first_<field>`` and ``last_<field>``.
    """
    matching = df.where(stage)
    inp = ordered(matching, order)
    nb = neighbors(inp, keys, fields, leads=list(range(1, hi)))
    lengths = []
    for n in range(lo, hi + 1):
        last = "" if n == 1 else f"next{n - 1}_"
        ok = F.lit(True) if n == 1 else F.col(f"next{n - 1}_present")
        lengths.append(F.when(ok, F.struct(F.lit(n).alias("length"),
                                           *[F.col(f"{last}{f}").alias(f"last_{f}")
                                             for f in fields])))
    runs = nb.select(*keys, *[F.col(f).alias(f"first_{f}") for f in fields],
                     F.explode(F.filter(F.array(*lengths), lambda x: x.isNotNull())).alias("_tm_r"))
    return runs.select(*keys, *[f"first_{f}" for f in fields], "_tm_r.*")


def optional_previous(df: DataFrame, keys: list[str], order: list[str], stage: Column,
                      optional: Column, fields: list[str]) -> DataFrame:
    """Matches of ``stage`` with an optional preceding stage: every row matching
    ``stage`` gives a match without it, and also one with the row directly
    before it when that row matches ``optional``.

    Output: keys, ``opt_<field>`` (null when absent) and ``main_<field>``.
    """
    flagged = df.select(*keys, *order, *[f for f in fields if f not in (*keys, *order)],
                        stage.alias("_tm_main"), optional.alias("_tm_opt"))
    inp = ordered(flagged, order)
    carried = list(dict.fromkeys([*fields, "_tm_main", "_tm_opt"]))
    nb = neighbors(inp, keys, carried, lags=[1]).where(F.col("_tm_main"))
    with_prev = F.col("prev1_present") & F.coalesce(F.col("prev1__tm_opt"), F.lit(False))
    options = F.array(F.lit(False), F.when(with_prev, F.lit(True)))
    out = nb.select("*", F.explode(F.filter(options, lambda x: x.isNotNull())).alias("_tm_with"))
    return out.select(*keys, *[F.when(F.col("_tm_with"), F.col(f"prev1_{f}")).alias(f"opt_{f}")
                               for f in fields],
                      *[F.col(f).alias(f"main_{f}") for f in fields])

