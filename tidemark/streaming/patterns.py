"""Event sequences on a live stream: strict runs, followed-by matches, repeats
and optional stages.

Stage conditions are evaluated by Spark as boolean columns; per key, Spark's
state store keeps the last ``k - 1`` rows, and each micro-batch appends the
key's new rows in order and reports every run of ``k`` consecutive rows that
satisfy the stages in turn.  Matches overlap, as in the batch form
(``tidemark.operators.patterns.strict_sequence``).  Rows of a key are taken in
the order they arrive across batches and sorted within a batch.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def strict_sequence_stream(df: DataFrame, key: str, order: list[str], stages: list[Column],
                           fields: list[str], within: tuple[str, int] | None = None) -> DataFrame:
    """Matches as ``key`` plus ``s{i}_<field>`` for each stage ``i``.

    ``within=(field, limit)`` keeps matches whose last minus first ``field``
    (a numeric column) is below ``limit``.
    """
    k = len(stages)
    flags = [f"_s{i}" for i in range(k)]
    cols = list(dict.fromkeys([*order, *fields]))
    staged = df.select(F.col(key).alias("_key"), *cols, *[s.alias(f) for s, f in zip(stages, flags)])
    types = {c: df.schema[c].dataType.simpleString() for c in fields}
    out_schema = ", ".join([f"{key} {df.schema[key].dataType.simpleString()}"]
                           + [f"s{i}_{f} {types[f]}" for i in range(k) for f in fields])

    def step(kk: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="mergesort")
        keep = [*cols, *flags]
        prev = pd.DataFrame(json.loads(state.get[0]), columns=keep) if state.exists else \
            pd.DataFrame(columns=keep)
        rows = pd.concat([prev, new[keep]], ignore_index=True)
        found = []
        for end in range(max(k - 1, len(prev)), len(rows)):
            start = end - k + 1
            if start < 0:
                continue
            window = rows.iloc[start:end + 1]
            if not all(bool(window.iloc[i][flags[i]]) for i in range(k)):
                continue
            if within is not None:
                span = window.iloc[-1][within[0]] - window.iloc[0][within[0]]
                if not span < within[1]:
                    continue
            found.append([kk[0]] + [window.iloc[i][f] for i in range(k) for f in fields])
        tail = rows.iloc[max(0, len(rows) - (k - 1)):] if k > 1 else rows.iloc[0:0]
        state.update((tail.to_json(orient="values"),))
        yield pd.DataFrame(found, columns=[key] + [f"s{i}_{f}" for i in range(k) for f in fields])

    return staged.groupBy("_key").applyInPandasWithState(
        step, out_schema, "tail string", "append", GroupStateTimeout.NoTimeout)


def first_following_stream(df: DataFrame, key: str, order: list[str], first: Column, then: Column,
                           fields: list[str]) -> DataFrame:
    """Each row matching ``first`` with the key's first later row matching
    ``then`` (``followedBy``), on a stream.

    Per key, state keeps the ``first`` rows still waiting for a match; every
    ``then`` row releases all of them, so each waits exactly until its match.
    Output: ``key``, ``<field>`` of the first row and ``then_<field>``.
    """
    cols = list(dict.fromkeys([*order, *fields]))
    staged = df.select(F.col(key).alias("_key"), *cols, first.alias("_first"), then.alias("_then"))
    types = {c: df.schema[c].dataType.simpleString() for c in fields}
    out_cols = [key, *fields, *[f"then_{f}" for f in fields]]
    out_schema = ", ".join([f"{key} {df.schema[key].dataType.simpleString()}"]
                           + [f"{f} {types[f]}" for f in fields]
                           + [f"then_{f} {types[f]}" for f in fields])

    def step(kk: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="mergesort")
        waiting = json.loads(state.get[0]) if state.exists else []
        found = []
        for row in new.to_dict("records"):
            if bool(row["_then"]):
                for w in waiting:
                    found.append([kk[0], *[w[f] for f in fields], *[row[f] for f in fields]])
                waiting = []
            if bool(row["_first"]):
                waiting.append({f: (row[f].item() if hasattr(row[f], "item") else row[f]) for f in cols})
        state.update((json.dumps(waiting),))
        yield pd.DataFrame(found, columns=out_cols)

    return staged.groupBy("_key").applyInPandasWithState(
        step, out_schema, "waiting string", "append", GroupStateTimeout.NoTimeout)


def _native(v):
    return v.item() if hasattr(v, "item") else v


def repeats_stream(df: DataFrame, key: str, order: list[str], stage: Column, lo: int, hi: int,
                   fields: list[str]) -> DataFrame:
    """Runs of ``lo`` to ``hi`` rows matching ``stage`` (others skipped), on a
    stream: every run is emitted when its last row arrives.  State keeps the
    key's last ``hi - 1`` matching rows.  Output: ``key``, ``length`` and
    ``first_<field>`` / ``last_<field>``."""
    cols = list(dict.fromkeys([*order, *fields]))
    staged = df.where(stage).select(F.col(key).alias("_key"), *cols)
    types = {c: df.schema[c].dataType.simpleString() for c in fields}
    out_cols = [key, *[f"first_{f}" for f in fields], "length", *[f"last_{f}" for f in fields]]
    out_schema = ", ".join([f"{key} {df.schema[key].dataType.simpleString()}"]
                           + [f"first_{f} {types[f]}" for f in fields] + ["length int"]
                           + [f"last_{f} {types[f]}" for f in fields])

    def step(kk: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="mergesort")
        recent = json.loads(state.get[0]) if state.exists else []
        found = []
        for row in new.to_dict("records"):
            recent.append({f: _native(row[f]) for f in cols})
            for n in range(lo, hi + 1):
                if len(recent) >= n:
                    head = recent[-n]
                    found.append([kk[0], *[head[f] for f in fields], n, *[recent[-1][f] for f in fields]])
            recent = recent[-(hi - 1):] if hi > 1 else []
        state.update((json.dumps(recent),))
        yield pd.DataFrame(found, columns=out_cols)

    return staged.groupBy("_key").applyInPandasWithState(
        step, out_schema, "recent string", "append", GroupStateTimeout.NoTimeout)


def optional_previous_stream(df: DataFrame, key: str, order: list[str], stage: Column,
                             optional: Column, fields: list[str]) -> DataFrame:
    """Each row matching ``stage`` as a match without the optional stage, and
    also with the key's directly preceding row when it matches ``optional``,
    on a stream.  State keeps the key's last row.  Output: ``key``,
    ``opt_<field>`` (null when absent) and ``main_<field>``."""
    cols = list(dict.fromkeys([*order, *fields]))
    staged = df.select(F.col(key).alias("_key"), *cols, stage.alias("_main"), optional.alias("_opt"))
    types = {c: df.schema[c].dataType.simpleString() for c in fields}
    out_cols = [key, *[f"opt_{f}" for f in fields], *[f"main_{f}" for f in fields]]
    out_schema = ", ".join([f"{key} {df.schema[key].dataType.simpleString()}"]
                           + [f"opt_{f} {types[f]}" for f in fields]
                           + [f"main_{f} {types[f]}" for f in fields])

    def step(kk: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="mergesort")
        last = json.loads(state.get[0]) if state.exists else None
        found = []
        for row in new.to_dict("records"):
            if bool(row["_main"]):
                found.append([kk[0], *[None for _ in fields], *[row[f] for f in fields]])
                if last is not None and last["_opt"]:
                    found.append([kk[0], *[last[f] for f in fields], *[row[f] for f in fields]])
            last = {**{f: _native(row[f]) for f in cols}, "_opt": bool(row["_opt"])}
        state.update((json.dumps(last),))
        yield pd.DataFrame(found, columns=out_cols)

    return staged.groupBy("_key").applyInPandasWithState(
        step, out_schema, "last string", "append", GroupStateTimeout.NoTimeout)


from tidemark._ship import by_value

by_value(__name__)
