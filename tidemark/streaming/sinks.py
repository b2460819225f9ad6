"""Stream sinks with exactly-once results across failures and restarts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sinks import fs
from tidemark.sinks.commits import batch_tag, query_name
from tidemark.sinks.keyed_table import KeyedTable


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "5 seconds")


# For streams whose state has nearly as many entries as the input has rows: it is kept on disk, with
# a bounded share in memory.  A checkpoint written before keeps the kind of state it has.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold ``settings`` while a stream is started, which copies them; the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def exactly_once_files(stream: DataFrame, output: str, checkpoint: str, fmt: str = "parquet",
                       available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Write a stream to a folder so that every row is published exactly once.

    The file sink records each batch's files in ``<output>/_spark_metadata``
    only when the batch commits; batch readers of ``output`` follow that log
    and ignore files of aborted or retried batches.  The checkpoint holds the
    source offsets, so a restart resumes after the last committed batch.  The log
    goes by batch number, which another checkpoint would start anew; so an output
    written under another checkpoint raises an error.
    """
    spark = stream.sparkSession
    if fs.exists(spark, f"{output}/_spark_metadata") and not fs.exists(spark, f"{checkpoint}/metadata"):
        raise ValueError(f"{output} was written with another checkpoint than {checkpoint}; new rows would be lost")
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start(output)


def upsert_stream(stream: DataFrame, table: KeyedTable, checkpoint: str, prepare=None,
                  output_mode: str = "append", available_now: bool = False,
                  interval: str | None = None, one_per_key: bool = False) -> StreamingQuery:
    """Upsert every micro-batch into a keyed table, once each.

    ``prepare(batch)`` reduces a batch to one row per key (by default the
    batch is used as it is).  A batch replayed after a failure finds itself
    committed and is skipped, so the table never applies a batch twice.
    ``one_per_key`` is that of ``KeyedTable.upsert``.

    In update mode a micro-batch without input only drops old state, and would write the
    whole table again for it; so old state is dropped with the next input instead.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        table.upsert(rows, tag=batch_tag(batch, batch_id), one_per_key=one_per_key)

    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"} if output_mode == "update" else {}
    with session_settings(stream.sparkSession, settings):
        return _trigger(writer, available_now, interval).start()


def by_query(batch: DataFrame) -> DataFrame:
    """A ``prepare`` function for running totals, which start anew with every checkpoint:
    adds the column ``query``, so that a table keyed by it too keeps the totals of each, to
    be summed by its readers."""
    return batch.withColumn("query", F.lit(query_name(batch)))


def latest_per_key(keys: list[str], order: list[str]):
    """A ``prepare`` function keeping each key's newest row by ``order``."""

    def prepare(batch: DataFrame) -> DataFrame:
        cols = [c for c in batch.columns if c not in keys]
        best = F.max_by(F.struct(*cols), F.struct(*order))
        return batch.groupBy(*keys).agg(best.alias("_tm_row")).select(*keys, "_tm_row.*")

    return prepare
