"""Running word count over a stream of chat messages.

Each micro-batch is split into words and counted with the batch operator
(a running count per word in ``(msg_id, pos)`` order, parallel for hot words).
The totals carried between batches live in a keyed table beside the output.  They
are brought up to date from the committed output before each batch, so counts go on
after a restart, and also when another input is counted into the same output.

Run as a job::

    python -m tidemark.streaming.word_count --input DIR --output DIR --checkpoint DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.jobs.chat import word_occurrence_counts
from tidemark.sinks.commits import batch_tag
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.streaming.batches import CommittedBatches


class RunningWordCount:
    """State and output of one running word count job."""

    def __init__(self, spark: SparkSession, output: str, state: str):
        self.spark = spark
        self.totals = KeyedTable(spark, state, ["word"], keep_versions=2)
        self.batches = CommittedBatches(spark, output)

    def earlier_totals(self) -> DataFrame | None:
        """The count of every word in the committed output.  A version of the totals has the
        number of the last output batch in it, so only later batches are read."""
        known = self.totals.latest_version()
        newest = self.batches.log.next_version() - 1
        if newest > (-1 if known is None else known):
            counts = self.batches.read(after=known)
            self.totals.upsert(counts.groupBy("word").agg(F.max("count").alias("total")), newest)
        return self.totals.read()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.batches.log.has_batch(batch_tag(batch, batch_id)):
            counts = word_occurrence_counts(batch, self.earlier_totals())
            self.batches.write(counts.where("pos IS NOT NULL"), batch_id)

    def read(self) -> DataFrame | None:
        return self.batches.read()


def start(spark: SparkSession, stream: DataFrame, output: str, checkpoint: str,
          available_now: bool = False) -> tuple[StreamingQuery, RunningWordCount]:
    job = RunningWordCount(spark, output, f"{output.rstrip('/')}/word_totals")
    writer = (stream.select("msg_id", "body").writeStream.foreachBatch(job.process)
              .option("checkpointLocation", f"{checkpoint.rstrip('/')}/query"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 seconds")
    return writer.start(), job


def main(argv: list[str] | None = None) -> None:
    from tidemark.sources.tables import SCHEMAS

    parser = argparse.ArgumentParser(description=__doc__.split("\n")[1])
    parser.add_argument("--input", required=True, help="folder where message files land")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--available-now", action="store_true",
                        help="process what is there and stop")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("running-word-count").getOrCreate()
    stream = (spark.readStream.schema(SCHEMAS["chat_messages"]).option("maxFilesPerTrigger", 1)
              .parquet(args.input))
    query, _ = start(spark, stream, args.output, args.checkpoint, args.available_now)
    query.awaitTermination()


if __name__ == "__main__":
    main()
