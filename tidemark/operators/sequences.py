"""Patterns of several stages over each key's rows in order.

A pattern is a list of stages.  A stage may match several rows in a row, may be missing, and
either directly follows the stage before it or skips rows up to its first match:

    find_sequences(actions, ["user_id"], ["ts_ms", "event_id"], [
        Stage("views", F.col("action") == "browse", times=(2, 4), optional=True),
        Stage("cart", F.col("action") == "cart", strict=True),
        Stage("pay", F.col("action") == "pay"),
    ], fields=["event_id", "ts_ms"], within=("ts_ms", 1_800_000))

The stages are compiled from the last to the first.  Each row learns how a match could go
on from it, which is what one later row already knows: the next one, or the first that fits.
So every step is a reverse scan (``tidemark.plans.scan``), which stays parallel for
hot keys, and no match is ever searched row by row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators._order import ordered, reuse
from tidemark.plans.scan import Agg, OrderedInput, prefix_scan


@dataclass(frozen=True)
class Stage:
    """One stage: ``times`` rows (least and most) that meet ``condition``.

    With ``strict`` its first row directly follows the last row of the stage before; otherwise it is
    the first later row that fits.  Rows between those of one stage are skipped unless
    ``together``.  An ``optional`` stage may be missing.  Alternatives are conditions joined by ``|``.
    """
    name: str
    condition: Column
    times: tuple[int, int] = (1, 1)
    strict: bool = False
    together: bool = False
    optional: bool = False


def _reachable(stages: list[Stage], after: int) -> tuple[list[int], bool]:
    """Stages that may come next after stage ``after``, and whether the match may end there."""
    found = []
    for i in range(after + 1, len(stages)):
        found.append(i)
        if not stages[i].optional:
            return found, False
    return found, True


def _joined(arrays: list[Column]) -> Column:
    return F.concat(*arrays) if len(arrays) > 1 else arrays[0]


def find_sequences(df: DataFrame, keys: list[str], order: list[str], stages: list[Stage], fields: list[str],
                   within: tuple[str, object] | None = None) -> DataFrame:
    """All matches of ``stages``; each number of repeats that fits gives one of its own.

    Output: the keys and, for each stage, ``<name>_count`` (0 if missing) and the fields of its first and
    last row, as ``<name>_first_<field>`` and ``<name>_last_<field>``.  ``order`` must tell a key's
    rows apart.  ``within=(field, limit)`` keeps matches whose last row's ``field`` minus that of the
    first row is below ``limit``.  Matches may overlap.
    """
    if not stages or all(s.optional for s in stages):
        raise ValueError("a pattern needs a stage that is not optional")
    if any(not 1 <= s.times[0] <= s.times[1] for s in stages):
        raise ValueError("a stage matches at least one row; a stage that may be missing is optional")
    own = [f"_tm_is{i}" for i in range(len(stages))]
    rows = df.select(*dict.fromkeys([*keys, *order, *fields]),
                     *[F.coalesce(s.condition, F.lit(False)).alias(c) for s, c in zip(stages, own)])
    inp: OrderedInput = ordered(rows, order, keys)
    here = F.struct(*fields)
    kind = rows.select(here).schema[0].dataType.simpleString()
    nothing = F.struct(*[F.lit(None).cast(f"struct<count:int,first:{kind},last:{kind}>").alias(f"s{i}") for i in range(len(stages))])
    none = F.filter(F.array(nothing), lambda _: F.lit(False))

    def later(found: list[tuple[str, Column, Column]]) -> None:
        """Add columns ``name``: the ``value`` of the first later row where ``fits``."""
        nonlocal inp
        at = [Agg(name, "min", F.when(fits, F.struct(*order, value.alias("_tm_value")))) for name, fits, value in found]
        out = prefix_scan(inp, keys, at, inclusive=False, descending=True)
        inp = reuse(out.withColumns({name: F.coalesce(F.col(name)["_tm_value"], none) for name, *_ in found}), inp)

    def step(i: int, strict: bool, name: str, value: str) -> tuple[str, Column, Column]:
        """How stage ``i`` goes on at the next row, or at the first later one that fits."""
        return name, F.lit(True) if strict else F.col(own[i]), F.when(F.col(own[i]), F.col(value)).otherwise(none)

    for i in reversed(range(len(stages))):
        least, most = stages[i].times
        following, may_end = _reachable(stages, i)
        later([step(k, stages[k].strict, f"_tm_to{i}_{k}", f"_tm_from{k}") for k in following]) if following else None
        ends = [F.col(f"_tm_to{i}_{k}") for k in following] + ([F.array(nothing)] if may_end else [])
        # the row as the stage's last one; earlier rows of the stage put themselves in front
        last = F.transform(_joined(ends), lambda m: m.withField(f"s{i}", F.struct(
            F.lit(1).alias("count"), here.alias("first"), here.alias("last"))))
        inp = reuse(inp.df.withColumn(f"_tm_run{i}_1", F.when(F.col(own[i]), last).otherwise(none)), inp)
        for n in range(2, most + 1):
            name = f"_tm_run{i}_{n}"
            later([step(i, stages[i].together, name, f"_tm_run{i}_{n - 1}")])
            longer = F.transform(name, lambda m: m.withField(f"s{i}", F.struct(
                F.lit(n).alias("count"), here.alias("first"), m[f"s{i}"]["last"].alias("last"))))
            inp = reuse(inp.df.withColumn(name, F.when(F.col(own[i]), longer).otherwise(none)), inp)
        inp = reuse(inp.df.withColumn(f"_tm_from{i}", _joined([F.col(f"_tm_run{i}_{n}") for n in range(least, most + 1)])), inp)

    starts, _ = _reachable(stages, -1)
    found = inp.df.select(*keys, here.alias("_tm_start"), F.explode(_joined([F.col(f"_tm_from{i}") for i in starts])).alias("_tm_m"))
    match = [F.col(f"_tm_m.s{i}") for i in range(len(stages))]
    if within is not None:
        field, limit = within
        end = F.coalesce(*[m["last"] for m in reversed(match)])
        found = found.where(end[field] - F.col("_tm_start")[field] < (limit if isinstance(limit, Column) else F.lit(limit)))
    return found.select(*keys, *reduce(list.__add__, [
        [F.coalesce(m["count"], F.lit(0)).alias(f"{s.name}_count"),
         *[m[part][f].alias(f"{s.name}_{part}_{f}") for part in ("first", "last") for f in fields]]
        for s, m in zip(stages, match)]))
