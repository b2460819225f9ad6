"""Shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: no ring or
table is kept, shards get equal shares, and with one shard more just that shard's
share of the rows moves, all of it into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import id_blocks, read_table

ROW_OVERHEAD = 16
BLOCK_ROWS = 200_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: jump ahead pseudo-randomly from shard to shard
    while the target exists, and stay at the last one reached."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    target = np.zeros(len(state))
    while len(moving):
        shard[moving] = target
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        target = np.floor((shard[moving] + 1) * (2.0**31 / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)))
        stay = target < shards
        moving, target = moving[stay], target[stay]
    return shard


def shard_of(key: str | Column, shards: int) -> Column:
    """The shard (from 0) of a whole-number key; null keys share the shard of one
    fixed key."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64), shards))

    return jump(F.xxhash64(key))


def assign_shards(df: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every row's ``shard``, its ``slot`` there (gapless from 0, by id) and its
    ``grown_shard`` if there were one shard more, with ``size`` and ``text_crc32``.

    Slots are numbered in blocks of ids and shifted by the rows in earlier blocks, so
    no shard is sorted in one task.  Texts stay where they are.  A null text
    has no bytes; rows with the same id share a shard and have slots of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    block = id_blocks(rows, "doc_id", block_rows)
    placed = rows.select("doc_id", (F.octet_length("text") + ROW_OVERHEAD).cast("long").alias("size"),
                         F.crc32("text").alias("text_crc32"), F.lit("key").alias("law"),
                         shard_of("doc_id", shards).alias("shard"), shard_of("doc_id", shards + 1).alias("grown_shard"),
                         block.alias("block"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    numbered = placed.withColumn("at", F.row_number().over(within) - 1)
    return numbered.join(starts, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("first") + F.col("at")).cast("long").alias("slot"),
        "grown_shard")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards."""
    return assign_shards(read_table(spark, data_dir, "documents"), 40)
