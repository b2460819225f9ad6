"""Jobs that write their results: exports, upsert tables and streams.

Each function runs its job to completion into a fresh folder below the
session's shared folder (``spark.checkpoint.dir``) unless locations are given,
and returns what a reader of the written result sees.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import double_text, split_tokens
from tidemark.functions.time import ms_to_timestamp
from tidemark.jobs.sensors import celsius
from tidemark.operators.routing import count_rows
from tidemark.session import fresh_path
from tidemark.sinks.files import (commit_run, current_folder, pair_back, publish, record_text, write_csv,
                                  write_text)
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sinks.writers import JsonLinesWriter, write_partitions
from tidemark.sources.tables import SCHEMAS, read_table, stream_table
from tidemark.streaming.checkpoints import aggregates_in_checkpoint
from tidemark.streaming.sinks import (STATE_ON_DISK, by_query, exactly_once_files, latest_per_key, session_settings,
                                      upsert_stream)


def checkpoint_of(output: str, data_dir: str) -> str:
    """The default checkpoint of a stream from ``data_dir`` to ``output``: a rerun resumes
    it, and another input has one of its own."""
    return f"{output.rstrip('/')}-checkpoint-{zlib.crc32(data_dir.encode()):08x}"


def readings_text_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Export every reading as ``(sensor_id,ts_ms,temperature)`` text, replacing
    earlier output; returns the exported lines read back, with their ``seq``."""
    output = output or fresh_path(spark, "readings_text")
    df = read_table(spark, data_dir, "sensor_readings").withColumn("text", record_text())
    write_text(df, "text", output)
    back = spark.read.text(current_folder(spark, output)).withColumnRenamed("value", "text")
    return pair_back(back, df, "seq", "text")


READINGS_TEXT_EXPORT_SQL = """
SELECT seq, '(' || sensor_id || ',' || CAST(ts_ms AS VARCHAR) || ','
            || coalesce(CAST(temperature AS VARCHAR), 'null') || ')' AS text
FROM sensor_readings
"""


def readings_csv_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Export every reading as a CSV record ``sensor_id,ts_ms,temperature``,
    replacing earlier output; returns the exported lines read back with ``seq``."""
    output = output or fresh_path(spark, "readings_csv")
    df = read_table(spark, data_dir, "sensor_readings")
    write_csv(df.select("sensor_id", "ts_ms", "temperature"), output)
    back = spark.read.text(current_folder(spark, output)).withColumnRenamed("value", "csv_line")
    expected = df.select("seq", F.concat_ws(",", "sensor_id", F.col("ts_ms").cast("string"),
                                            F.coalesce(double_text("temperature"), F.lit("")))
                         .alias("csv_line"))
    return pair_back(back, expected, "seq", "csv_line")


READINGS_CSV_EXPORT_SQL = """
SELECT seq, sensor_id || ',' || CAST(ts_ms AS VARCHAR) || ',' || coalesce(CAST(temperature AS VARCHAR), '')
         AS csv_line
FROM sensor_readings
"""


def clean_reading_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The cleaned history of measurements in Celsius, written to ``<output>/history``.

    Re-deliveries of a measurement (equal sensor, event time and temperature) are merged
    into its first arrival.  Readings without a finite temperature, or with the error
    code -999, go whole to ``<output>/quarantine``.
    """
    output = output or fresh_path(spark, "clean_readings")
    df = read_table(spark, data_dir, "sensor_readings")
    sound = F.coalesce(F.abs("temperature") < float("inf"), F.lit(False)) & (F.col("temperature") != -999.0)
    publish(df.where(~F.coalesce(sound, F.lit(False))), f"{output}/quarantine", lambda w, p: w.parquet(p))
    merged = (df.where(sound).groupBy(F.btrim("sensor_id", F.lit(" ")).alias("sensor_id"), "ts_ms", "temperature")
              .agg(F.min(F.struct("received_at", "seq")).alias("first"), F.count("*").alias("deliveries")))
    history = merged.select("first.seq", "sensor_id", ms_to_timestamp("ts_ms").alias("event_time"), celsius().alias("celsius"),
                            "first.received_at", "deliveries")
    return spark.read.schema(history.schema).parquet(publish(history, f"{output}/history", lambda w, p: w.parquet(p)))


CLEAN_READING_HISTORY_SQL = """
SELECT arg_min(seq, (received_at, seq)) AS seq, trim(sensor_id, ' ') AS sensor_id, epoch_ms(ts_ms) AS event_time,
       (temperature - 32) * 5 / 9 AS celsius, min(received_at) AS received_at, count(*) AS deliveries
FROM sensor_readings WHERE isfinite(temperature) AND temperature <> -999.0
GROUP BY trim(sensor_id, ' '), ts_ms, temperature
"""


def exactly_once_reading_files(spark: SparkSession, data_dir: str, output: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Stream the readings into a folder with exactly-once publication and
    return the folder's committed content."""
    output = output or fresh_path(spark, "reading_files")
    checkpoint = checkpoint or checkpoint_of(output, data_dir)
    q = exactly_once_files(stream_table(spark, data_dir, "sensor_readings"), output, checkpoint,
                           available_now=True)
    q.awaitTermination()
    return spark.read.schema(SCHEMAS["sensor_readings"]).parquet(output)


EXACTLY_ONCE_READING_FILES_SQL = "SELECT seq, sensor_id, ts_ms, temperature, received_at FROM sensor_readings"


def sensor_temperature_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Stream readings into a keyed table holding each sensor's latest
    temperature (update if present, else insert); returns the table."""
    table_path = table_path or fresh_path(spark, "sensor_latest")
    table = KeyedTable(spark, table_path, ["sensor_id"],
                       order=["received_at", "last_seq"], keep_versions=2)
    checkpoint = checkpoint or checkpoint_of(table_path, data_dir)
    stream = stream_table(spark, data_dir, "sensor_readings").select(
        "sensor_id", "temperature", F.col("seq").alias("last_seq"), "received_at")
    q = upsert_stream(stream, table, checkpoint,
                      prepare=latest_per_key(["sensor_id"], ["received_at", "last_seq"]),
                      available_now=True)
    q.awaitTermination()
    return table.read().select("sensor_id", "temperature", "last_seq")


SENSOR_TEMPERATURE_UPSERT_SQL = """
SELECT sensor_id, arg_max_null(temperature, (received_at, seq)) AS temperature,
       arg_max(seq, (received_at, seq)) AS last_seq
FROM sensor_readings GROUP BY sensor_id
"""


def resumable_sensor_totals(spark: SparkSession, data_dir: str, table_path: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Per-sensor counts and temperature sums maintained by a streaming
    aggregation (state in the checkpoint) and upserted into a keyed table.  Totals of
    several inputs are added."""
    table_path = table_path or fresh_path(spark, "sensor_totals")
    table = KeyedTable(spark, table_path, ["query", "sensor_id"],
                       keep_versions=2)
    checkpoint = checkpoint or checkpoint_of(table_path, data_dir)
    totals = (stream_table(spark, data_dir, "sensor_readings").groupBy("sensor_id")
              .agg(F.count(F.lit(1)).alias("rows"), F.count("temperature").alias("readings"),
                   F.sum("temperature").alias("temperature_sum")))
    q = upsert_stream(totals, table, checkpoint, prepare=by_query, output_mode="update", available_now=True)
    q.awaitTermination()
    return table.read().groupBy("sensor_id").agg(*[F.sum(c).alias(c) for c in ("rows", "readings", "temperature_sum")])


RESUMABLE_SENSOR_TOTALS_SQL = """
SELECT sensor_id, count(*) AS rows, count(temperature) AS readings, sum(temperature) AS temperature_sum
FROM sensor_readings GROUP BY sensor_id
"""


def compare_totals(held: DataFrame, published: DataFrame) -> DataFrame:
    """Each sensor's totals in ``held``, and whether ``published`` has the same; sums may differ by
    one part in a billion.  Sensors of either side are kept."""
    both = held.alias("h").join(published.alias("p"), F.col("h.sensor_id").eqNullSafe(F.col("p.sensor_id")), "full")
    ours, theirs = F.col("h.temperature_sum"), F.col("p.temperature_sum")
    near = F.abs(ours - theirs) <= F.greatest(F.abs(ours), F.abs(theirs)) * 1e-9
    same = (F.col("h.rows").eqNullSafe(F.col("p.rows")) & F.col("h.readings").eqNullSafe(F.col("p.readings"))
            & (ours.eqNullSafe(theirs) | F.coalesce(near, F.lit(False))))
    return both.select(F.coalesce("h.sensor_id", "p.sensor_id").alias("sensor_id"), "h.rows", "h.readings", "h.temperature_sum",
                       same.alias("agrees"))


def sensor_totals_audit(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Bring the totals of ``resumable_sensor_totals`` up to date, and compare what it published with the
    totals that the stopped job's checkpoint holds."""
    table_path = table_path or fresh_path(spark, "sensor_totals")
    checkpoint = checkpoint_of(table_path, data_dir)
    published = resumable_sensor_totals(spark, data_dir, table_path, checkpoint)
    held = aggregates_in_checkpoint(spark, checkpoint, "sensor_id string", "rows long, readings long, temperature_sum double")
    return compare_totals(held, published)


SENSOR_TOTALS_AUDIT_SQL = """
SELECT sensor_id, count(*) AS rows, count(temperature) AS readings, sum(temperature) AS temperature_sum, true AS agrees
FROM sensor_readings GROUP BY sensor_id
"""


def streaming_word_count(spark: SparkSession, data_dir: str, output: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Read chat messages as a stream and emit the running count after every
    word occurrence; returns all emitted rows."""
    from tidemark.streaming.word_count import start

    output = output or fresh_path(spark, "word_counts")
    checkpoint = checkpoint or checkpoint_of(output, data_dir)
    q, job = start(spark, stream_table(spark, data_dir, "chat_messages"), output, checkpoint,
                   available_now=True)
    q.awaitTermination()
    return job.read().select("msg_id", "pos", "word", "count")


def counted_messages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Pass every chat message to the job's sink while counting the rows, and
    report the count once the job has finished."""
    output = output or fresh_path(spark, "counted_messages")
    passed, obs = count_rows(read_table(spark, data_dir, "chat_messages"), "rows")
    publish(passed, output, lambda w, p: w.parquet(p))
    return spark.createDataFrame([(int(obs.get["rows"]),)], "rows bigint")


COUNTED_MESSAGES_SQL = "SELECT count(*) AS rows FROM chat_messages"


def partition_writer_export(spark: SparkSession, data_dir: str, output: str | None = None
                            ) -> DataFrame:
    """Write chat messages through a user writer opened and closed once per
    partition; returns what the writer stored."""
    output = output or fresh_path(spark, "partition_writer")
    df = read_table(spark, data_dir, "chat_messages").select("msg_id", "sender", "body")
    folder = commit_run(spark, output, lambda path: write_partitions(df, lambda: JsonLinesWriter(path)))
    return spark.read.schema("msg_id bigint, sender string, body string").json(folder)


PARTITION_WRITER_EXPORT_SQL = "SELECT msg_id, sender, body FROM chat_messages"


def streaming_window_average(spark: SparkSession, data_dir: str, output: str | None = None,
                             checkpoint: str | None = None, delay: str = "5 seconds") -> DataFrame:
    """Per-sensor 5-second Celsius averages on the live reading stream under an
    event-time watermark; readings arriving after their window closed are
    dropped by the engine.  Every change of a window updates its row, so windows still
    open when the input ends are there too.  A window that several inputs have readings of
    has the average of them all."""
    output = output or fresh_path(spark, "window_average")
    checkpoint = checkpoint or checkpoint_of(output, data_dir)
    stream = (stream_table(spark, data_dir, "sensor_readings")
              .where(F.col("temperature").isNotNull())
              .withColumn("event_time", ms_to_timestamp("ts_ms"))
              .withWatermark("event_time", delay))
    agg = (stream.groupBy("sensor_id", F.window("event_time", "5 seconds").alias("w"))
           .agg(F.count(F.lit(1)).alias("readings"), F.sum(celsius()).alias("celsius_sum"))
           .select("sensor_id", F.col("w.start").alias("window_start"),
                   F.col("w.end").alias("window_end"), "readings", "celsius_sum"))
    table = KeyedTable(spark, output, ["query", "sensor_id", "window_start"], keep_versions=2)
    with session_settings(spark, STATE_ON_DISK):
        q = upsert_stream(agg, table, checkpoint, prepare=by_query, output_mode="update", available_now=True, one_per_key=True)
    q.awaitTermination()
    return (table.read().groupBy("sensor_id", "window_start", "window_end")
            .agg(F.sum("readings").alias("readings"), (F.sum("celsius_sum") / F.sum("readings")).alias("avg_celsius")))


def word_count_job(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Batch word count: read text lines from ``input_path``, split each on
    single spaces, count every word and write the counts to ``output``
    (replacing earlier output for readers).  Returns the written counts."""
    lines = spark.read.text(input_path)
    words = lines.select(F.explode(split_tokens(F.col("value"), " ")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    folder = publish(counts, output, lambda w, p: w.parquet(p))
    return spark.read.parquet(folder)
