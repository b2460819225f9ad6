"""Jobs over sensor readings: windows, running aggregates and count windows.

Arrival order of readings is ``received_at`` then ``seq``; event time is
``ts_ms``.  ``sensor_id`` compares exactly, so an id with a trailing space is
another sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import align_ms, epoch_ms_text, micros_to_ms, ms_to_date, ms_to_timestamp
from tidemark.operators.counts import count_window, sliding_count_window
from tidemark.operators.running import running_extreme, running_max_by
from tidemark.operators.user import running_reduce
from tidemark.operators.windows import (session_aggregate, sliding_aggregate, time_weighted_mean,
                                        tumbling_aggregate, window_listing)
from tidemark.plans.scan import spread
from tidemark.sources.tables import read_table

ARRIVAL = ["received_at", "seq"]


def celsius(col: str = "temperature"):
    """Fahrenheit to Celsius as ``(f - 32) * 5 / 9``."""
    return (F.col(col) - 32) * 5 / 9


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def sensor_celsius_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Celsius temperature per sensor and 5-second event-time window."""
    df = readings(spark, data_dir).where(F.col("temperature").isNotNull())
    return tumbling_aggregate(df, ["sensor_id"], "ts_ms", 5_000,
                              [F.count(F.lit(1)).alias("readings"),
                               F.avg(celsius()).alias("avg_celsius")], with_end=True)


SENSOR_CELSIUS_AVERAGE_SQL = """
SELECT sensor_id, epoch_ms(ts_ms - ts_ms % 5000) AS window_start,
       epoch_ms(ts_ms - ts_ms % 5000 + 5000) AS window_end,
       count(*) AS readings, avg((temperature - 32) * 5 / 9) AS avg_celsius
FROM sensor_readings WHERE temperature IS NOT NULL
GROUP BY ALL
"""


def hourly_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly count, min, max and mean Celsius per sensor; re-deliveries (equal
    sensor, event time and temperature) count once."""
    df = readings(spark, data_dir).where(F.col("temperature").isNotNull())
    # a busy sensor-hour is cut into minutes, which are merged where they are before the hours meet
    minutes = df.select("sensor_id", "ts_ms", "temperature", align_ms(F.col("ts_ms"), 60_000).alias("_m"))
    distinct = spread(minutes, ["sensor_id", "_m"]).distinct()
    parts = distinct.groupBy("sensor_id", "_m").agg(F.count(F.lit(1)).alias("n"), F.min(celsius()).alias("low"),
                                                    F.max(celsius()).alias("high"), F.sum(celsius()).alias("total"))
    hours = parts.select("*", align_ms(F.col("_m"), 3_600_000).alias("_h")).drop("_m")
    out = spread(hours, ["sensor_id", "_h"], df.count()).groupBy("sensor_id", "_h").agg(
        F.sum("n").alias("measurements"), F.min("low").alias("min_celsius"), F.max("high").alias("max_celsius"),
        (F.sum("total") / F.sum("n")).alias("avg_celsius"))
    return out.select("sensor_id", ms_to_timestamp("_h").alias("hour_start"), "measurements",
                      "min_celsius", "max_celsius", "avg_celsius")


HOURLY_SENSOR_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT sensor_id, ts_ms, temperature FROM sensor_readings
           WHERE temperature IS NOT NULL)
SELECT sensor_id, epoch_ms(ts_ms - ts_ms % 3600000) AS hour_start, count(*) AS measurements,
       min((temperature - 32) * 5 / 9) AS min_celsius, max((temperature - 32) * 5 / 9) AS max_celsius,
       avg((temperature - 32) * 5 / 9) AS avg_celsius
FROM m GROUP BY ALL
"""


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: deliveries, distinct measurements (equal event time and
    temperature, a null temperature equal to a null) and the re-deliveries
    between them — how much the gateway repeats itself."""
    df = readings(spark, data_dir)
    measured = (df.groupBy("sensor_id", "ts_ms", "temperature")
                .agg(F.count(F.lit(1)).alias("_copies")))
    out = measured.groupBy("sensor_id").agg(F.sum("_copies").alias("deliveries"),
                                            F.count(F.lit(1)).alias("measurements"))
    return out.select("sensor_id", "deliveries", "measurements",
                      (F.col("deliveries") - F.col("measurements")).alias("redeliveries"))


REDELIVERY_REPORT_SQL = """
WITH m AS (SELECT sensor_id, ts_ms, temperature, count(*) AS copies FROM sensor_readings GROUP BY ALL)
SELECT sensor_id, CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS measurements,
       CAST(sum(copies) AS BIGINT) - count(*) AS redeliveries
FROM m GROUP BY sensor_id
"""


# Silence longer than this between two readings of a sensor is reported.
SILENCE_MS = 600_000


def sensor_silence_gaps(spark: SparkSession, data_dir: str, silence_ms: int = SILENCE_MS) -> DataFrame:
    """Per sensor, in event-time order (``ts_ms`` then ``seq``), every pair of
    consecutive readings more than ``silence_ms`` apart: the sensor was silent
    from the first to the second.  Re-deliveries and null temperatures count as
    readings."""
    from tidemark.operators._order import ordered
    from tidemark.plans.scan import neighbors

    df = readings(spark, data_dir).select("sensor_id", "seq", "ts_ms")
    nb = neighbors(ordered(df, ["ts_ms", "seq"]), ["sensor_id"], ["seq", "ts_ms"], lags=[1])
    gaps = nb.where(F.col("prev1_present") & (F.col("ts_ms") - F.col("prev1_ts_ms") > silence_ms))
    return gaps.select("sensor_id", F.col("prev1_seq").alias("before_seq"),
                       F.col("seq").alias("after_seq"),
                       ms_to_timestamp("prev1_ts_ms").alias("silent_from"),
                       ms_to_timestamp("ts_ms").alias("silent_until"),
                       (F.col("ts_ms") - F.col("prev1_ts_ms")).alias("silence_ms"))


SENSOR_SILENCE_GAPS_SQL = """
WITH o AS (SELECT sensor_id, seq, ts_ms, lag(seq) OVER w AS pseq, lag(ts_ms) OVER w AS pts
           FROM sensor_readings WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, seq))
SELECT sensor_id, pseq AS before_seq, seq AS after_seq, epoch_ms(pts) AS silent_from,
       epoch_ms(ts_ms) AS silent_until, ts_ms - pts AS silence_ms
FROM o WHERE pts IS NOT NULL AND ts_ms - pts > 600000
"""


def cold_reading_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading unchanged, flagged ``alert`` when below 32 °F (null never
    alerts).  The side output is ``where(alert)``; see
    ``tidemark.sinks.files.write_routed`` to write both from one pass."""
    df = readings(spark, data_dir)
    return df.select("seq", "sensor_id", "temperature",
                     F.coalesce(F.col("temperature") < 32, F.lit(False)).alias("alert"))


COLD_READING_ALERTS_SQL = """
SELECT seq, sensor_id, temperature, coalesce(temperature < 32, false) AS alert FROM sensor_readings
"""


def write_cold_reading_outputs(spark: SparkSession, data_dir: str, main_output: str,
                               alert_output: str) -> tuple[str, str]:
    """Write every reading to the main output and the alerts to a side output,
    both from one pass over the readings."""
    from tidemark.sinks.files import write_routed

    return write_routed(cold_reading_alerts(spark, data_dir), "alert", main_output, alert_output)


def hottest_reading_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, the whole hottest reading of its sensor so far in
    arrival order; a later reading wins a tie."""
    df = readings(spark, data_dir).where(F.col("temperature").isNotNull())
    out = running_max_by(df, ["sensor_id"], ARRIVAL, "temperature", ["seq", "ts_ms"])
    return out.select("seq", "sensor_id", "best_seq", "best_ts_ms", "best_temperature")


HOTTEST_READING_SO_FAR_SQL = """
SELECT seq, sensor_id, best.seq AS best_seq, best.ts_ms AS best_ts_ms, best.temperature AS best_temperature
FROM (SELECT seq, sensor_id,
             max({'t': temperature, 'r': received_at, 's': seq, 'seq': seq, 'ts_ms': ts_ms,
                  'temperature': temperature})
               OVER (PARTITION BY sensor_id ORDER BY received_at, seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
      FROM sensor_readings WHERE temperature IS NOT NULL)
"""


def _running_extreme(spark, data_dir, kind: str) -> DataFrame:
    df = readings(spark, data_dir).where(F.col("temperature").isNotNull())
    name = f"{kind}_temperature"
    out = running_extreme(df, ["sensor_id"], ARRIVAL, "temperature", kind, name, ["ts_ms"])
    return out.select("seq", "sensor_id", "first_ts_ms", name)


def running_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum temperature per sensor in arrival order; other fields
    kept from the sensor's first reading."""
    return _running_extreme(spark, data_dir, "max")


def running_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running minimum temperature per sensor in arrival order; other fields
    kept from the sensor's first reading."""
    return _running_extreme(spark, data_dir, "min")


_RUNNING_EXTREME_SQL = """
SELECT seq, sensor_id,
       first_value(ts_ms) OVER (PARTITION BY sensor_id ORDER BY received_at, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_ts_ms,
       {fn}(temperature) OVER (PARTITION BY sensor_id ORDER BY received_at, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {fn}_temperature
FROM sensor_readings WHERE temperature IS NOT NULL
"""
RUNNING_MAX_TEMPERATURE_SQL = _RUNNING_EXTREME_SQL.format(fn="max")
RUNNING_MIN_TEMPERATURE_SQL = _RUNNING_EXTREME_SQL.format(fn="min")


def count_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature sum of each full group of three consecutive readings per
    sensor in arrival order; an incomplete tail emits nothing."""
    df = readings(spark, data_dir).where(F.col("temperature").isNotNull())
    out = count_window(df, ["sensor_id"], ARRIVAL, "temperature", 3, ["seq"])
    return out.select("sensor_id", "group_no", "last_seq", "temperature_sum")


COUNT_WINDOW_SUM_SQL = """
WITH n AS (SELECT sensor_id, seq, temperature,
                  row_number() OVER (PARTITION BY sensor_id ORDER BY received_at, seq) AS rn
           FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT sensor_id, (rn - 1) // 3 + 1 AS group_no, arg_max(seq, rn) AS last_seq,
       sum(temperature) AS temperature_sum
FROM n GROUP BY ALL HAVING count(*) = 3
"""


def sliding_count_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every second reading of a sensor, the sum of its last five readings
    or fewer, in arrival order."""
    df = readings(spark, data_dir).where(F.col("temperature").isNotNull())
    out = sliding_count_window(df, ["sensor_id"], ARRIVAL, "temperature", 5, 2, ["seq"])
    return out.select("seq", "sensor_id", "rows", "temperature_sum").withColumnRenamed(
        "rows", "readings")


SLIDING_COUNT_WINDOW_SUM_SQL = """
SELECT seq, sensor_id, readings, temperature_sum FROM (
  SELECT seq, sensor_id,
         row_number() OVER w AS rn,
         CAST(count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS INTEGER) AS readings,
         sum(temperature) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS temperature_sum
  FROM sensor_readings WHERE temperature IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY received_at, seq))
WHERE rn % 2 = 0
"""


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 10-second event-time windows starting every 5 s."""
    df = readings(spark, data_dir)
    return sliding_aggregate(df, ["sensor_id"], "ts_ms", 10_000, 5_000,
                             [F.count(F.lit(1)).alias("readings")])


SLIDING_WINDOW_COUNTS_SQL = """
WITH w AS (SELECT sensor_id, ts_ms - ts_ms % 5000 AS s FROM sensor_readings
           UNION ALL SELECT sensor_id, ts_ms - ts_ms % 5000 - 5000 FROM sensor_readings)
SELECT sensor_id, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, count(*) AS readings
FROM w GROUP BY ALL
"""


def processing_time_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature sum per sensor for each 10 seconds of arrival time, with the
    window bounds as epoch milliseconds."""
    df = readings(spark, data_dir).where(F.col("temperature").isNotNull())
    micros = F.unix_micros("received_at")
    start_ms = micros_to_ms(F.timestamp_micros(micros - F.pmod(micros, F.lit(10_000_000))))
    out = (df.withColumn("window_start_ms", start_ms)
           .groupBy("sensor_id", "window_start_ms")
           .agg(F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temperature_sum")))
    return out.select("sensor_id", "window_start_ms", (F.col("window_start_ms") + 10_000)
                      .alias("window_end_ms"), "readings", "temperature_sum")


PROCESSING_TIME_SUM_SQL = """
WITH r AS (SELECT sensor_id, temperature, epoch_us(received_at) AS us FROM sensor_readings
           WHERE temperature IS NOT NULL)
SELECT sensor_id, (us - us % 10000000) // 1000 AS window_start_ms,
       (us - us % 10000000) // 1000 + 10000 AS window_end_ms,
       count(*) AS readings, sum(temperature) AS temperature_sum
FROM r GROUP BY ALL
"""


def session_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature sum per sensor over bursts of arrivals separated by more
    than 10 seconds of silence; a session ends 10 s after its last arrival."""
    df = (readings(spark, data_dir).where(F.col("temperature").isNotNull())
          .withColumn("_us", F.unix_micros("received_at")))
    out = session_aggregate(df, ["sensor_id"], "_us", 10_000_000,
                            [F.count(F.lit(1)).alias("readings"),
                             F.sum("temperature").alias("temperature_sum")], tiebreak=["seq"])
    return out.select("sensor_id", F.timestamp_micros("session_start").alias("session_start"),
                      F.timestamp_micros("session_end").alias("session_end"),
                      "readings", "temperature_sum")


SESSION_SUM_SQL = """
WITH r AS (SELECT sensor_id, temperature, epoch_us(received_at) AS us FROM sensor_readings
           WHERE temperature IS NOT NULL),
f AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY sensor_id ORDER BY us) <= 10000000
                     THEN 0 ELSE 1 END AS nw FROM r),
s AS (SELECT *, sum(nw) OVER (PARTITION BY sensor_id ORDER BY us, nw DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT sensor_id, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 10000000) AS session_end,
       count(*) AS readings, sum(temperature) AS temperature_sum
FROM s GROUP BY sensor_id, sid
"""


def window_rows_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading re-emitted with its sensor's 10-second window, position in
    ``(ts_ms, seq)`` order and the window's row count."""
    df = readings(spark, data_dir)
    out = window_listing(df, ["sensor_id"], "ts_ms", 10_000, ["ts_ms", "seq"])
    return out.select("seq", "sensor_id", "window_start", "window_end", "position",
                      "window_rows", "ts_ms", "temperature")


WINDOW_ROWS_LISTING_SQL = """
SELECT seq, sensor_id, epoch_ms(ts_ms - ts_ms % 10000) AS window_start,
       epoch_ms(ts_ms - ts_ms % 10000 + 10000) AS window_end,
       CAST(row_number() OVER (PARTITION BY sensor_id, ts_ms - ts_ms % 10000 ORDER BY ts_ms, seq) AS INTEGER) AS position,
       count(*) OVER (PARTITION BY sensor_id, ts_ms - ts_ms % 10000) AS window_rows, ts_ms, temperature
FROM sensor_readings
"""


def reading_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time as UTC text with milliseconds, arrival time as epoch
    milliseconds (toward the past) and their difference."""
    df = readings(spark, data_dir)
    received = micros_to_ms("received_at")
    return df.select("seq", epoch_ms_text("ts_ms").alias("event_time_text"),
                     received.alias("received_ms"), (received - F.col("ts_ms")).alias("lag_ms"))


READING_TIME_TEXT_SQL = """
SELECT seq, strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S.%g') AS event_time_text,
       epoch_us(received_at) // 1000 AS received_ms, epoch_us(received_at) // 1000 - ts_ms AS lag_ms
FROM sensor_readings
"""


def gated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that pass a sensor's gate while a switch command holds it open."""
    from tidemark.operators.control import timed_gate

    switches = read_table(spark, data_dir, "sensor_switches")
    out = timed_gate(readings(spark, data_dir), switches, "sensor_id", "ts_ms", "issued_ms",
                     "duration_ms")
    return out.select("seq", "sensor_id", "ts_ms", "temperature")





GATED_READINGS_SQL = """
WITH sw AS (SELECT sensor_id, issued_ms, duration_ms FROM sensor_switches WHERE duration_ms > 0),
ev AS (SELECT sensor_id, issued_ms AS t, 1 AS rk, true AS op, NULL::BIGINT AS seq, NULL::DOUBLE AS temp FROM sw
       UNION ALL SELECT sensor_id, issued_ms + duration_ms, 0, false, NULL, NULL FROM sw
       UNION ALL SELECT sensor_id, ts_ms, 2, NULL, seq, temperature FROM sensor_readings),
s AS (SELECT *, last_value(op IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY t, rk
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
      FROM ev)
SELECT seq, sensor_id, t AS ts_ms, temp AS temperature FROM s WHERE rk = 2 AND st
"""


ERROR_CODE = -999.0


def measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that hold a temperature: a finite number, and not the sensors' error code."""
    t = F.col("temperature")
    return readings(spark, data_dir).where(t.isNotNull() & ~F.isnan(t) & (F.abs(t) != float("inf")) & (t != ERROR_CODE))


def daily_time_weighted_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Celsius temperature per sensor and UTC day, weighted by how long each reading held.

    Sensors report irregularly; a plain mean would let a busy minute outweigh a quiet hour.
    """
    df = measured(spark, data_dir).select("sensor_id", "ts_ms", *ARRIVAL, celsius().alias("c"))
    out = time_weighted_mean(df, ["sensor_id"], "ts_ms", 86_400_000, ARRIVAL, "c", "celsius")
    return out.select("sensor_id", ms_to_date("window_start_ms").alias("day"), "covered_ms", "celsius")


DAILY_TIME_WEIGHTED_CELSIUS_SQL = """
WITH r AS (SELECT sensor_id, ts_ms, ts_ms - ts_ms % 86400000 AS d, arg_max(temperature, (received_at, seq)) AS t
           FROM sensor_readings WHERE isfinite(temperature) AND temperature <> -999 GROUP BY ALL),
h AS (SELECT *, coalesce(lead(ts_ms) OVER (PARTITION BY sensor_id, d ORDER BY ts_ms), d + 86400000) - ts_ms AS held FROM r)
SELECT sensor_id, CAST(epoch_ms(d) AS DATE) AS day, CAST(sum(held) AS BIGINT) AS covered_ms,
       sum((t - 32) * 5 / 9 * held) / sum(held) AS celsius
FROM h GROUP BY sensor_id, d
"""


def widest_rise(earlier: dict, later: dict) -> dict:
    """Lowest and highest temperature and largest rise over two runs of readings, from those of each."""
    return {"lowest": min(earlier["lowest"], later["lowest"]), "highest": max(earlier["highest"], later["highest"]),
            "largest_rise": max(earlier["largest_rise"], later["largest_rise"], later["highest"] - earlier["lowest"])}


def largest_warming_so_far(spark: SparkSession, data_dir: str, fold=widest_rise) -> DataFrame:
    """For each reading, the largest rise in temperature that its sensor has shown up to then, in event
    time; a cooler that fails warms up.  ``fold`` combines two neighbouring runs of readings."""
    df = measured(spark, data_dir).select("seq", "sensor_id", "ts_ms", "temperature")
    start = {"lowest": F.col("temperature"), "highest": F.col("temperature"), "largest_rise": F.lit(0.0)}
    return running_reduce(df, ["sensor_id"], ["ts_ms", "seq"], start, fold).select("seq", "sensor_id", "largest_rise")


LARGEST_WARMING_SO_FAR_SQL = """
WITH r AS (SELECT seq, sensor_id, ts_ms,
                  temperature - min(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS rise
           FROM sensor_readings WHERE isfinite(temperature) AND temperature <> -999)
SELECT seq, sensor_id, max(rise) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS largest_rise FROM r
"""


from tidemark._ship import by_value

by_value(__name__)
