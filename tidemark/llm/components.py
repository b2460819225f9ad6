"""Connected components of a graph too large for one machine.

Alternates two steps until nothing changes: every node passes its smallest
neighbour to its larger neighbours, then to its smaller ones.  Each step is a
grouped minimum and a join, the number of links never grows, and the number
of rounds grows with the logarithm of the longest path.  Every round is written to
the shared folder, so neither lineage nor a lost executor makes it start over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def _to_smallest(pairs: DataFrame, forward) -> DataFrame:
    """For pairs ``u, v``: each ``v`` accepted by ``forward`` linked to the smallest
    of ``u`` and its partners."""
    smallest = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return pairs.join(smallest, "u").where(forward).select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node with a
    link; ``links`` has two columns of one type, in any order and with repeats."""
    a, b = links.columns
    pairs = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                pairs.select("v", "v").distinct())
        before = state
        both = pairs.union(pairs.select("v", "u"))
        up = _to_smallest(both, F.col("v") > F.col("u")).distinct()
        smallest = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(smallest, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        pairs = stored(down.select("e.u", "e.v").where("u != v").distinct(), "links")
