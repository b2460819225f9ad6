"""Shared helper: build an ordered input from column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from tidemark.plans.scan import OrderedInput, order_input


def ordered(df: DataFrame, order: list[str | Column], keys: list[str] | None = None) -> OrderedInput:
    """Order buckets for ``df`` by ``order``; the first column decides buckets.  With ``keys``,
    only keys that need several buckets are cut."""
    first = order[0]
    is_ts = False
    if isinstance(first, str):
        is_ts = isinstance(df.schema[first].dataType, (T.TimestampType, T.TimestampNTZType))
    return order_input(df, list(order), lead_is_timestamp=is_ts, keys=keys)


def reuse(df: DataFrame, like: OrderedInput) -> OrderedInput:
    """The same bucketing for a DataFrame derived row-for-row from ``like.df``."""
    return OrderedInput(df, like.order, like.buckets, like.descending_order, like.lead)
