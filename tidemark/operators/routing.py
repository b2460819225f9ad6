"""Pass-through operators: counting rows as they pass and routing to outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation


def count_rows(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Pass ``df`` through unchanged while counting its rows.

    The count is gathered by the executors as the rows pass (no second job) and
    can be read from the returned observation once an action on the returned
    DataFrame has finished: ``obs.get[name]``.
    """
    obs = Observation(f"count_{name}")
    return df.observe(obs, F.count(F.lit(1)).alias(name)), obs


def route(df: DataFrame, condition: Column, name: str = "route") -> DataFrame:
    """Add a boolean route column; each output is one filter on it."""
    return df.withColumn(name, F.coalesce(condition, F.lit(False)))
