"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import fresh_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation
    and everything that reads the table sees the same rows.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(files: DataFrame) -> DataFrame:
    """A list of files with about one to a task.  The number is given, since adaptive
    execution would put so few rows into one task."""
    return files.repartition(max(1, files.count()))


def map_arrow(df: DataFrame, run: Callable, *added: tuple[str, str]) -> DataFrame:
    """``df`` passed through ``run`` (record batches to record batches), which may append
    the columns ``added`` (name and type).  Any column names do: ``run`` sees numbers."""
    fields = [(f.name, f.dataType) for f in df.schema] + list(added)
    schema = StructType()
    for i, (_, kind) in enumerate(fields):
        schema.add(f"_{i}", kind)
    numbered = df.toDF(*schema.names[:len(df.columns)])
    return numbered.mapInArrow(run, schema).toDF(*[name for name, _ in fields])


def once_per_process(key, make: Callable):
    """``make()``, computed once in each Python worker and kept for later tasks.

    The value lives in a module of its own because functions shipped by value
    bring fresh globals to every task.
    """
    kept = sys.modules.setdefault("tidemark_worker_values", types.ModuleType("tidemark_worker_values"))
    values = kept.__dict__.setdefault("values", {})
    if key not in values:
        values[key] = make()
    return values[key]


def id_blocks(df: DataFrame, id_col: str, rows: int) -> Column:
    """A block number that ascends with the whole-number ``id_col``, for about ``rows``
    rows a block.

    Blocks are ranges of equal width, so where ids are unique none can hold more rows
    than its range is wide.  Rows without an id have a block before all others.
    """
    low, high, count = df.agg(F.min(id_col), F.max(id_col), F.count(id_col)).first()
    width = min(max((high - low + 1) * rows // count, 1), (1 << 63) - 1) if count else 1
    return F.coalesce(F.expr(f"`{id_col}` div {width}L"), F.lit(-1 << 63))
