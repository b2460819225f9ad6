"""A commit log of numbered versions on the shared file system.

A writer puts its output in a fresh, uniquely named folder and then commits a
version whose marker names that folder.  Readers only follow committed markers,
so output is visible all at once or not at all, and nothing is ever deleted or
overwritten: a new version replaces the old one for readers.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.sinks import fs


class CommitLog:
    """Markers are empty files named ``<version>-<folder>``, created atomically,
    so reading the log is a single directory listing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def committed(self) -> dict[int, str]:
        """Committed versions and the folder each one names."""
        out: dict[int, str] = {}
        for name in fs.list_names(self.spark, self.path):
            head, _, folder = name.partition("-")
            if not head.isdigit() or not folder:
                continue
            out.setdefault(int(head), folder)
        return out

    def has_batch(self, tag: str) -> bool:
        """Whether the micro-batch named ``tag`` (see ``batch_tag``) is committed."""
        return any(f"-{tag}-" in folder for folder in self.committed().values())

    def next_version(self) -> int:
        return max(self.committed(), default=-1) + 1

    def commit(self, version: int, folder: str) -> bool:
        return fs.create_marker(self.spark, f"{self.path}/{version:020d}-{folder}")


def batch_tag(batch: DataFrame, batch_id: int) -> str:
    """A name for a micro-batch that only its own replay shares.

    Batch numbers start anew with every checkpoint, so the id of the query, which the
    checkpoint holds, is part of the name.
    """
    return f"{query_name(batch)}.{int(batch_id)}"


def query_name(batch: DataFrame) -> str:
    """The id of the stream query that ``batch`` belongs to; it stays the same as long as
    the query's checkpoint does."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
    return query.replace("-", "")


def unique_folder(prefix: str, version: int | None = None, tag: str = "") -> str:
    stamp = f"{version:020d}" if version is not None else f"{time.time_ns():020d}"
    return f"{prefix}-{stamp}-{tag + '-' if tag else ''}{uuid.uuid4().hex[:8]}"
