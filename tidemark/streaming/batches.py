"""Per-batch outputs of ``foreachBatch`` jobs.

Each micro-batch writes its rows into a fresh folder and commits it under the name of
its query and its number.  A batch replayed after a restart finds its name committed and
writes nothing, so every batch is published exactly once; batches of a new checkpoint
have new names and are added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.sinks.commits import CommitLog, batch_tag, unique_folder


class CommittedBatches:
    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output.rstrip("/")
        self.log = CommitLog(spark, f"{self.output}/_commits")

    def publish(self, batch: DataFrame, batch_id: int, fill: Callable[[str, int], None]) -> bool:
        """Let ``fill(folder, version)`` write any number of tables below a new folder, and
        commit them together.  If it fails, readers see none of them."""
        tag = batch_tag(batch, batch_id)
        if self.log.has_batch(tag):
            return False
        version = self.log.next_version()
        folder = unique_folder("batch", version, tag)
        fill(f"{self.output}/{folder}", version)
        self.log.commit(version, folder)
        return True

    def write(self, rows: DataFrame, batch_id: int) -> bool:
        return self.publish(rows, batch_id, lambda folder, _: rows.write.mode("errorifexists").parquet(folder))

    def part(self, name: str, schema: str) -> DataFrame:
        """The table ``name`` of all committed batches that hold several; empty if there are none."""
        folders = [f"{self.output}/{folder}/{name}" for folder in self.log.committed().values()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, schema: str | None = None, after: int | None = None,
             without: str | None = None) -> DataFrame | None:
        """All committed batches, or those that followed version ``after``, except the one
        named ``without`` (see ``batch_tag``)."""
        done = {v: folder for v, folder in self.log.committed().items()
                if (after is None or v > after) and (without is None or f"-{without}-" not in folder)}
        if not done:
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*[f"{self.output}/{done[v]}" for v in sorted(done)])

    def last(self, schema: str, without: str | None = None) -> DataFrame:
        """The newest committed batch, except the one named ``without``; empty if there is none."""
        done = {v: folder for v, folder in self.log.committed().items() if without is None or f"-{without}-" not in folder}
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.output}/{done[max(done)]}")
