"""Per-key running aggregates held in Spark's keyed state store.

Each micro-batch hands a key's new rows to the state function, which sorts
them by the given order, numbers them from the stored count and stores the
new count.  Used on a live stream of actions; over a whole table the batch
form (``tidemark.operators.running.running_count``) gives the same counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def running_counter_stream(stream: DataFrame, key: str, order: list[str], emit: list[str]
                           ) -> DataFrame:
    """Emit ``emit`` columns plus ``count`` for every row: the key's row count so far."""
    out_schema = ", ".join([f"{c} {stream.schema[c].dataType.simpleString()}" for c in emit]
                           + ["count bigint"])

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="mergesort")
        seen = state.get[0] if state.exists else 0
        counts = seen + pd.RangeIndex(1, len(rows) + 1)
        state.update((int(seen + len(rows)),))
        out = rows[emit].copy()
        out["count"] = counts.astype("int64")
        yield out

    return stream.groupBy(key).applyInPandasWithState(
        step, out_schema, "seen long", "append", GroupStateTimeout.NoTimeout)


_CUMULATIVE = {"sum": "cumsum", "max": "cummax", "min": "cummin"}


def running_aggregate_stream(stream: DataFrame, key: str, order: list[str], emit: list[str],
                             value: str, kind: str, name: str) -> DataFrame:
    """Emit ``emit`` columns plus ``name``: the key's running ``sum``, ``max`` or
    ``min`` of ``value`` (as a double) after every row; null values leave it
    unchanged.  The aggregate so far is kept in state between micro-batches."""
    if kind not in _CUMULATIVE:
        raise ValueError(f"unknown kind {kind!r}")
    out_schema = ", ".join([f"{c} {stream.schema[c].dataType.simpleString()}" for c in emit]
                           + [f"{name} double"])

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="mergesort")
        values = rows[value].astype("float64")
        if state.exists:
            values = pd.concat([pd.Series([state.get[0]]), values], ignore_index=True)
        running = getattr(values, _CUMULATIVE[kind])(skipna=True).ffill()
        if state.exists:
            running = running.iloc[1:].reset_index(drop=True)
        out = rows[emit].reset_index(drop=True)
        out[name] = running.to_numpy()
        last = running.dropna()
        if len(last):
            state.update((float(last.iloc[-1]),))
        yield out

    return stream.groupBy(key).applyInPandasWithState(
        step, out_schema, "acc double", "append", GroupStateTimeout.NoTimeout)


def keyed_process(stream: DataFrame, keys: list[str], on_rows: Callable, on_timer: Callable,
                  output: str, kept: str) -> DataFrame:
    """User logic per key, with state and a timer in event time.

    ``on_rows(key, rows, state)`` gets a key's new rows of a micro-batch in one pandas
    frame, ``on_timer(key, state)`` runs once the stream's watermark has passed the time set
    by ``state.setTimeoutTimestamp``.  Both return a frame of rows with the schema
    ``output``, or None.  ``state`` is Spark's ``GroupState`` with the schema ``kept``; a
    key has one timer, which each call has to set anew.
    """

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            out = on_timer(key, state)
        else:
            out = on_rows(key, pd.concat(list(batches), ignore_index=True), state)
        if out is not None:
            yield out

    return stream.groupBy(*keys).applyInPandasWithState(
        step, output, kept, "append", GroupStateTimeout.EventTimeTimeout)


from tidemark._ship import by_value

by_value(__name__)
