"""Control streams that change how a keyed data stream is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators._order import ordered
from tidemark.plans.scan import Agg, prefix_scan


def timed_gate(data: DataFrame, switches: DataFrame, key: str, data_ts: str, issued: str,
               duration: str) -> DataFrame:
    """Pass a key's data rows only while a switch holds its gate open.

    The gate starts closed.  A switch with positive duration opens it at
    ``issued`` and closes it at ``issued + duration``; closes are never
    cancelled, so an earlier switch's close shuts the gate even after a later
    switch opened it.  Opens, closes and data are processed in time order,
    closes before opens before data at equal times.

    The switches become open and close events in the same table as the data;
    the gate state at a data row is the last event before it, a running
    "latest" per key computed as a segmented scan.
    """
    sw = switches.where(F.col(duration) > 0)
    opens = sw.select(F.col(key), F.col(issued).alias("_tm_t"), F.lit(1).alias("_tm_rank"),
                      F.lit(True).alias("_tm_open"))
    closes = sw.select(F.col(key), (F.col(issued) + F.col(duration)).alias("_tm_t"),
                       F.lit(0).alias("_tm_rank"), F.lit(False).alias("_tm_open"))
    rows = data.select("*", F.col(data_ts).alias("_tm_t"), F.lit(2).alias("_tm_rank"),
                       F.lit(None).cast("boolean").alias("_tm_open"))
    events = rows.unionByName(opens, allowMissingColumns=True).unionByName(
        closes, allowMissingColumns=True)
    inp = ordered(events, ["_tm_t", "_tm_rank"])
    last = F.when(F.col("_tm_open").isNotNull(),
                  F.struct(F.col("_tm_t"), F.col("_tm_rank"), F.col("_tm_open").alias("open")))
    state = prefix_scan(inp, [key], [Agg("_tm_last", "max", last)])
    passed = state.where((F.col("_tm_rank") == 2) & F.coalesce(F.col("_tm_last.open"), F.lit(False)))
    return passed.select(*data.columns)
