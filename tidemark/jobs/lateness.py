"""Jobs that judge sensor readings against a global event-time watermark.

Readings arrive in ``(received_at, seq)`` order across all sensors.  The
watermark before a reading follows the largest ``ts_ms`` of all earlier
arrivals; it is computed as a parallel prefix maximum, never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import ms_to_timestamp
from tidemark.operators.lateness import (EXPIRED, lateness_class,
                                         split_late, window_firings, with_watermark_before)
from tidemark.operators.lateness import punctuated_watermark as marker_watermark
from tidemark.session import fresh_path
from tidemark.sinks.files import read_split, write_split
from tidemark.sources.tables import read_table

ARRIVAL = ["received_at", "seq"]
# Sensor whose readings publish the watermark in the punctuated job.
MARKER_SENSOR = "sn-0000000"


def _readings(spark, data_dir):
    return read_table(spark, data_dir, "sensor_readings")


REDIRECTED = "seq long, sensor_id string, ts_ms long, temperature double"


def judged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with ``is_late``: its event time is below the ascending
    watermark (largest earlier event time minus 1 ms)."""
    out = split_late(_readings(spark, data_dir), ARRIVAL, "ts_ms")
    return out.select("seq", "sensor_id", "ts_ms", "temperature", "is_late")


def late_reading_redirect(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write on-time readings to a main output and late ones, whole, to a side output; returns both with
    ``is_late``.  ``redirected_readings`` reads either."""
    output = output or fresh_path(spark, "late_redirect")
    write_split(judged_readings(spark, data_dir), "is_late", output)
    return read_split(spark, output, REDIRECTED, "is_late")


def redirected_readings(spark: SparkSession, output: str, late: bool) -> DataFrame:
    """The late or the on-time readings below ``output``."""
    return read_split(spark, output, REDIRECTED, "is_late", late)


# Reference formulation: the watermark before a reading as a global window.
_MAX_BEFORE = """max(ts_ms) OVER (ORDER BY received_at, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

LATE_READING_REDIRECT_SQL = f"""
SELECT seq, sensor_id, ts_ms, temperature, coalesce(ts_ms < {_MAX_BEFORE} - 1, false) AS is_late
FROM sensor_readings
"""


def late_reading_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the late readings, each with the ascending watermark that it missed."""
    out = with_watermark_before(_readings(spark, data_dir), ARRIVAL, "ts_ms")
    return out.where(F.col("ts_ms") < F.col("watermark_ms")).select("seq", "sensor_id", "ts_ms", "temperature", "watermark_ms")


LATE_READING_SIDE_OUTPUT_SQL = f"""
WITH r AS (SELECT seq, sensor_id, ts_ms, temperature, {_MAX_BEFORE} - 1 AS watermark_ms FROM sensor_readings)
SELECT * FROM r WHERE ts_ms < watermark_ms
"""


def late_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival, readings that arrived and how many of them were late."""
    out = split_late(_readings(spark, data_dir), ARRIVAL, "ts_ms")
    micros = F.unix_micros("received_at")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    return (out.groupBy(hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum(F.col("is_late").cast("bigint")).alias("late_readings")))


LATE_READING_PROFILE_SQL = f"""
WITH r AS (SELECT received_at, coalesce(ts_ms < {_MAX_BEFORE} - 1, false) AS late
           FROM sensor_readings)
SELECT make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 3600000000) AS hour_start,
       count(*) AS readings, CAST(sum(CAST(late AS INTEGER)) AS BIGINT) AS late_readings
FROM r GROUP BY ALL
"""


def late_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor 5-second window counts, first fired by the on-time readings
    and re-fired by every reading within 5 s of allowed lateness, under a 5 s
    out-of-orderness watermark."""
    classified = lateness_class(_readings(spark, data_dir), ARRIVAL, "ts_ms", 5_000, 5_000,
                                5_000, extra_ms=1)
    fired = window_firings(classified, ["sensor_id"], ARRIVAL)
    return fired.select("sensor_id", ms_to_timestamp("window_start_ms").alias("window_start"),
                        "firing", "row_count", "is_update")


LATE_WINDOW_UPDATES_SQL = f"""
WITH c AS (
  SELECT seq, sensor_id, received_at, ts_ms - ts_ms % 5000 AS ws, {_MAX_BEFORE} - 5001 AS wm
  FROM sensor_readings),
k AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 5000 - 1 THEN 'on_time'
                     WHEN wm < ws + 5000 - 1 + 5000 THEN 'update' ELSE 'expired' END AS cls FROM c),
n0 AS (SELECT sensor_id, ws, count(*) AS n FROM k WHERE cls = 'on_time' GROUP BY ALL),
u AS (SELECT sensor_id, ws, row_number() OVER (PARTITION BY sensor_id, ws ORDER BY received_at, seq) AS kk
      FROM k WHERE cls = 'update'),
f AS (SELECT sensor_id, ws, 1 AS firing, n AS row_count FROM n0
      UNION ALL
      SELECT u.sensor_id, u.ws, CAST(u.kk + CASE WHEN n0.n IS NULL THEN 0 ELSE 1 END AS INTEGER),
             coalesce(n0.n, 0) + u.kk
      FROM u LEFT JOIN n0 USING (sensor_id, ws))
SELECT sensor_id, epoch_ms(ws) AS window_start, CAST(firing AS INTEGER) AS firing,
       CAST(row_count AS BIGINT) AS row_count, firing > 1 AS is_update FROM f
"""


def expired_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late-data output: readings whose 10-second window had expired beyond
    5 s of allowed lateness when they arrived.  The accepted readings per window
    are ``lateness != 'expired'`` of ``lateness_class``."""
    classified = lateness_class(_readings(spark, data_dir), ARRIVAL, "ts_ms", 10_000, 0, 5_000,
                                extra_ms=1)
    out = classified.where(F.col("lateness") == EXPIRED)
    return out.select("seq", "sensor_id", "ts_ms", "temperature",
                      ms_to_timestamp("window_start_ms").alias("window_start"))


EXPIRED_WINDOW_ROWS_SQL = f"""
WITH c AS (SELECT seq, sensor_id, ts_ms, temperature, ts_ms - ts_ms % 10000 AS ws,
                  {_MAX_BEFORE} - 1 AS wm FROM sensor_readings)
SELECT seq, sensor_id, ts_ms, temperature, epoch_ms(ws) AS window_start FROM c
WHERE wm >= ws + 10000 - 1 + 5000
"""


def accepted_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main output beside the expired rows: per sensor and 10-second window,
    the readings accepted on time or within 5 s of allowed lateness."""
    classified = lateness_class(_readings(spark, data_dir), ARRIVAL, "ts_ms", 10_000, 0, 5_000,
                                extra_ms=1)
    return (classified.where(F.col("lateness") != EXPIRED)
            .groupBy("sensor_id", ms_to_timestamp("window_start_ms").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("lateness") != "on_time", 1)).alias("late_accepted")))


ACCEPTED_WINDOW_COUNTS_SQL = f"""
WITH c AS (SELECT sensor_id, ts_ms - ts_ms % 10000 AS ws, {_MAX_BEFORE} - 1 AS wm FROM sensor_readings)
SELECT sensor_id, epoch_ms(ws) AS window_start, count(*) AS readings,
       count(*) FILTER (WHERE wm IS NOT NULL AND wm >= ws + 10000 - 1) AS late_accepted
FROM c WHERE wm IS NULL OR wm < ws + 10000 - 1 + 5000 GROUP BY ALL
"""


def tumbling_sum_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor 10-second window sums under a 5-second out-of-orderness
    watermark; readings arriving after their window fired are discarded."""
    df = with_watermark_before(_readings(spark, data_dir), ARRIVAL, "ts_ms", 5_000, 0, "_wm")
    end = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(10_000)) + 10_000
    accepted = df.where((F.col("_wm").isNull() | (F.col("_wm") < end - 1))
                        & F.col("temperature").isNotNull())
    ws = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(10_000))
    return (accepted.groupBy("sensor_id", ms_to_timestamp(ws).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temperature_sum")))


TUMBLING_SUM_WITH_WATERMARK_SQL = f"""
WITH c AS (SELECT sensor_id, ts_ms, temperature, ts_ms - ts_ms % 10000 AS ws,
                  {_MAX_BEFORE} - 5000 AS wm FROM sensor_readings)
SELECT sensor_id, epoch_ms(ws) AS window_start, count(*) AS readings, sum(temperature) AS temperature_sum
FROM c WHERE (wm IS NULL OR wm < ws + 10000 - 1) AND temperature IS NOT NULL GROUP BY ALL
"""


def punctuated_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark before each reading when only the marker sensor's readings
    publish it: the largest event time seen so far minus 5 seconds."""
    df = _readings(spark, data_dir)
    out = marker_watermark(df, ARRIVAL, "ts_ms", F.col("sensor_id") == MARKER_SENSOR, 5_000)
    return out.select("seq", "watermark_ms")


PUNCTUATED_WATERMARK_SQL = """
WITH m AS (SELECT seq, received_at, sensor_id,
                  max(ts_ms) OVER (ORDER BY received_at, seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mx
           FROM sensor_readings)
SELECT seq, max(CASE WHEN sensor_id = 'sn-0000000' THEN mx - 5000 END)
              OVER (ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS watermark_ms
FROM m
"""
