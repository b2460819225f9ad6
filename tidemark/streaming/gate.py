"""The timed gate on live streams of readings and switch commands.

Both streams become events of one keyed stream: opens and closes derived from
switches, and readings.  Per key, Spark's state store keeps the switch events
not yet passed (closes scheduled in the future included) plus the last one
before them.  Each micro-batch sorts the key's new events by time (closes,
then opens, then readings at equal times) and lets a reading through when the
latest switch event at or before it is an open.  All switch events are kept, so
a reading is judged right however late it comes.  Given ``lateness_ms``, events older
than that before the newest reading are dropped from state, which bounds it; a
reading arriving later still sees the gate as it stood at the cut-off.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_SCHEMA = "t array<bigint>, rank array<int>, open array<boolean>, newest bigint"


def gate_events(readings: DataFrame, switches: DataFrame, key: str, data_ts: str, issued: str,
                duration: str, carry: list[str]) -> DataFrame:
    """Readings, opens and closes as one tagged stream (rank 0 close, 1 open, 2 reading)."""
    sw = switches.where(F.col(duration) > 0)
    cols = [F.col(c) for c in carry]
    rows = readings.select(F.col(key).alias("_key"), F.col(data_ts).alias("_t"),
                           F.lit(2).alias("_rank"), F.lit(None).cast("boolean").alias("_open"), *cols)
    nulls = [F.lit(None).cast(readings.schema[c].dataType).alias(c) for c in carry]
    opens = sw.select(F.col(key).alias("_key"), F.col(issued).alias("_t"), F.lit(1).alias("_rank"),
                      F.lit(True).alias("_open"), *nulls)
    closes = sw.select(F.col(key).alias("_key"), (F.col(issued) + F.col(duration)).alias("_t"),
                       F.lit(0).alias("_rank"), F.lit(False).alias("_open"), *nulls)
    return rows.unionByName(opens).unionByName(closes)


def gated_stream(readings: DataFrame, switches: DataFrame, key: str, data_ts: str, issued: str,
                 duration: str, carry: list[str], lateness_ms: int | None = None) -> DataFrame:
    """Readings (their ``carry`` columns) that pass the gate, from two streams."""
    events = gate_events(readings, switches, key, data_ts, issued, duration, carry)
    out_schema = ", ".join(f"{c} {readings.schema[c].dataType.simpleString()}" for c in carry)

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(batches), ignore_index=True)
        if state.exists:
            t, rank, opened, newest = state.get
            kept = pd.DataFrame({"_t": list(t), "_rank": list(rank), "_open": list(opened)})
        else:
            kept, newest = pd.DataFrame({"_t": [], "_rank": [], "_open": []}), None
        switches_now = pd.concat([kept, new[new["_rank"] < 2][["_t", "_rank", "_open"]]],
                                 ignore_index=True).sort_values(["_t", "_rank"], kind="mergesort")
        rows = new[new["_rank"] == 2].sort_values("_t", kind="mergesort")
        passed = []
        times, ranks, flags = (switches_now["_t"].tolist(), switches_now["_rank"].tolist(),
                               switches_now["_open"].tolist())
        i, last = 0, None
        for idx, t in zip(rows.index, rows["_t"].tolist()):
            while i < len(times) and (times[i], ranks[i]) <= (t, 2):
                last = flags[i]
                i += 1
            if last:
                passed.append(idx)
        if len(rows):
            newest = int(rows["_t"].max()) if newest is None else max(int(newest), int(rows["_t"].max()))
        if lateness_ms is not None and newest is not None and len(switches_now):
            cut = newest - lateness_ms
            older = switches_now[switches_now["_t"] < cut]
            switches_now = pd.concat([older.tail(1), switches_now[switches_now["_t"] >= cut]])
        state.update((switches_now["_t"].astype("int64").tolist(),
                      switches_now["_rank"].astype("int32").tolist(),
                      switches_now["_open"].astype(bool).tolist(), newest))
        yield rows.loc[passed, carry]

    return events.groupBy("_key").applyInPandasWithState(
        step, out_schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


from tidemark._ship import by_value

by_value(__name__)
