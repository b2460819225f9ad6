"""Jobs that report from a live stream and correct what they reported.

Each micro-batch is reduced in parallel and merged with what earlier batches left open, so
results do not depend on where batches are cut, and no key's rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import align_ms, ms_to_timestamp
from tidemark.jobs.lateness import ARRIVAL
from tidemark.jobs.live import histories
from tidemark.jobs.outputs import checkpoint_of
from tidemark.jobs.sensors import celsius
from tidemark.operators._order import ordered
from tidemark.operators.lateness import max_before
from tidemark.plans.scan import Agg, prefix_scan, spread
from tidemark.session import fresh_path
from tidemark.sinks.commits import batch_tag
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sources.tables import stream_table
from tidemark.streaming.batches import CommittedBatches
from tidemark.streaming.sinks import exactly_once_files

FREEZING = 32.0
ALARM_READINGS = 3
HOUR_MS = 3_600_000
DELAY_MS = 5_000
PAY_WITHIN_MS = 30 * 60_000


def _each_batch(stream: DataFrame, process, checkpoint: str) -> None:
    """Hand all that has arrived to ``process`` in micro-batches."""
    (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def cold_runs(readings: DataFrame) -> DataFrame:
    """Runs of consecutive readings below freezing, per sensor in arrival order.

    ``run`` counts the warmer readings before it, so a run and the reading that ends it
    share a row: ``readings``, ``seqs`` (its first three), ``min_temperature`` and
    ``cleared_seq``.
    """
    cold = F.col("temperature") < FREEZING
    numbered = prefix_scan(ordered(readings, ARRIVAL), ["sensor_id"],
                           [Agg("run", "count", F.when(~cold, 1)), Agg("place", "count", F.when(cold, 1))], inclusive=False)
    # Cold readings of a run have consecutive places, so the first of each remainder are the first three.
    firsts = [F.min(F.when(cold & (F.col("place") % ALARM_READINGS == r), F.struct("place", "seq"))) for r in range(ALARM_READINGS)]
    return numbered.groupBy("sensor_id", "run").agg(
        F.count(F.when(cold, 1)).alias("readings"), F.array_sort(F.array_compact(F.array(*firsts)))["seq"].alias("seqs"),
        F.min(F.when(cold, F.col("temperature"))).alias("min_temperature"), F.max(F.when(~cold, F.col("seq"))).alias("cleared_seq"))


def freezing_alarms(spark: SparkSession, data_dir: str, output: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Alarms of sensors with three readings in a row below freezing.

    An alarm is in the table from its third reading on, and is updated while the run
    lasts and when a warmer reading clears it.
    """
    output = output or fresh_path(spark, "freezing_alarms")
    alarms = KeyedTable(spark, f"{output}/alarms", ["raised_seq"], keep_versions=2)
    open_runs = KeyedTable(spark, f"{output}/open_runs", ["sensor_id"], keep_versions=2)

    def process(batch: DataFrame, batch_id: int) -> None:
        runs, before = cold_runs(batch), open_runs.read()
        if before is not None:  # the first run of a batch goes on where the sensor's last one stopped
            before = before.select("sensor_id", F.lit(0).cast("long").alias("run"), F.struct("readings", "seqs", "min_temperature").alias("b"))
            runs = runs.join(before, ["sensor_id", "run"], "left").select(
                "sensor_id", "run", (F.col("readings") + F.coalesce("b.readings", F.lit(0))).alias("readings"),
                F.slice(F.concat(F.coalesce("b.seqs", F.array().cast("array<bigint>")), "seqs"), 1, ALARM_READINGS).alias("seqs"),
                F.least("min_temperature", "b.min_temperature").alias("min_temperature"), "cleared_seq")
        runs = runs.persist()
        try:
            alarms.upsert(runs.where(F.col("readings") >= ALARM_READINGS).select(
                "sensor_id", F.col("seqs")[0].alias("first_seq"), F.col("seqs")[ALARM_READINGS - 1].alias("raised_seq"),
                "cleared_seq", "readings", "min_temperature"), tag=batch_tag(batch, batch_id))
            last = runs.groupBy("sensor_id").agg(F.max_by(F.struct("readings", "seqs", "min_temperature", "cleared_seq"), "run").alias("r"))
            still = F.col("r.cleared_seq").isNull()
            open_runs.upsert(last.select(
                "sensor_id", F.when(still, F.col("r.readings")).otherwise(0).alias("readings"),
                F.when(still, F.col("r.seqs")).otherwise(F.array().cast("array<bigint>")).alias("seqs"),
                F.when(still, F.col("r.min_temperature")).alias("min_temperature")), tag=batch_tag(batch, batch_id))
        finally:
            runs.unpersist()

    readings = stream_table(spark, data_dir, "sensor_readings", max_files_per_trigger).where("temperature IS NOT NULL")
    _each_batch(readings, process, checkpoint_of(output, data_dir))
    return alarms.read().select("sensor_id", "first_seq", "raised_seq", "cleared_seq", "readings", "min_temperature")


FREEZING_ALARMS_SQL = """
WITH r AS (SELECT *, temperature < 32 AS cold, row_number() OVER (PARTITION BY sensor_id ORDER BY received_at, seq) AS n
           FROM sensor_readings WHERE temperature IS NOT NULL),
g AS (SELECT *, n - row_number() OVER (PARTITION BY sensor_id, cold ORDER BY n) AS g,
             lead(seq) OVER (PARTITION BY sensor_id ORDER BY n) AS following FROM r)
SELECT sensor_id, arg_min(seq, n) AS first_seq, list(seq ORDER BY n)[3] AS raised_seq,
       arg_max_null(following, n) AS cleared_seq, count(*) AS readings, min(temperature) AS min_temperature
FROM g WHERE cold GROUP BY sensor_id, g HAVING count(*) >= 3
"""


def _passed(newest_ms: int | None) -> Column:
    """Whether the watermark has passed the end of the hour ``start_ms``, once ``newest_ms`` was read."""
    return F.coalesce(F.col("start_ms") + (HOUR_MS - 1) <= F.lit(newest_ms).cast("long") - (DELAY_MS + 1), F.lit(False))


def _newest_and_size(sums: DataFrame) -> tuple[int | None, int]:
    return tuple(sums.agg(F.max("newest_ms"), F.count(F.lit(1))).first())


def _hourly_averages(sums: DataFrame, rows: int) -> DataFrame:
    hours = spread(sums, ["sensor_id", "start_ms"], rows).groupBy("sensor_id", "start_ms").agg(*[F.sum(c).alias(c) for c in ("on_time", "on_time_sum", "late", "late_sum")])
    together = F.coalesce("on_time_sum", F.lit(0.0)) + F.coalesce("late_sum", F.lit(0.0))
    return hours.where("on_time + late > 0").select(
        "sensor_id", ms_to_timestamp("start_ms").alias("window_start"), F.col("on_time").alias("on_time_readings"),
        F.try_divide("on_time_sum", "on_time").alias("published_celsius"), F.col("late").alias("late_readings"),
        (together / (F.col("on_time") + F.col("late"))).alias("corrected_celsius"))


def corrected_sensor_averages(spark: SparkSession, data_dir: str, output: str | None = None, closed_only: bool = False,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly Celsius averages per sensor: as published when the watermark passed the end
    of the hour, and corrected by the readings that came later.

    While the stream runs, each micro-batch puts the hours that the watermark has just
    passed, and those that late readings changed, into the keyed table ``<output>/published``.
    Late readings are kept whole in ``<output>/late``.  ``closed_only`` leaves out hours that
    the watermark has not passed yet, whose average may still change.
    """
    output = output or fresh_path(spark, "corrected_averages")
    late_rows, sums = CommittedBatches(spark, f"{output}/late"), CommittedBatches(spark, f"{output}/sums")
    published = KeyedTable(spark, f"{output}/published", ["sensor_id", "window_start"], keep_versions=2)

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch, batch_id)
        earlier = sums.read(without=tag)  # a batch that is repeated may have its sums there already
        newest, hours = (None, 0) if earlier is None else _newest_and_size(earlier)
        rows = max_before(batch, ARRIVAL, "ts_ms", "before").withColumn("start_ms", align_ms(F.col("ts_ms"), HOUR_MS))
        watermark = F.greatest("before", F.lit(newest).cast("long")) - (DELAY_MS + 1)
        rows = rows.withColumn("late", F.coalesce(watermark >= F.col("start_ms") + (HOUR_MS - 1), F.lit(False))).persist()
        try:
            late_rows.write(rows.where("late AND temperature IS NOT NULL").select(*batch.columns), batch_id)
            on_time, late = F.when(~F.col("late"), celsius()), F.when(F.col("late"), celsius())
            arrived, size = rows.agg(F.max("ts_ms"), F.count(F.lit(1))).first()
            written = Observation()
            new = sums.write(spread(rows, ["sensor_id", "start_ms"], size).groupBy("sensor_id", "start_ms").agg(
                F.count(on_time).alias("on_time"), F.sum(on_time).alias("on_time_sum"), F.count(late).alias("late"),
                F.sum(late).alias("late_sum"), F.max("ts_ms").alias("newest_ms"))
                .observe(written, F.count(F.lit(1)).alias("hours")), batch_id)
            parts = sums.read()
            hours = hours + written.get["hours"] if new else parts.count()
            changed = parts.where(_passed(max((ms for ms in (newest, arrived) if ms is not None), default=None)))
            if newest is not None and published.latest_version() is not None:  # else the table gets all closed hours
                starts = changed.where(~_passed(newest)).select("start_ms").union(rows.where("late").select("start_ms")).distinct()
                changed = changed.join(F.broadcast(starts), "start_ms", "left_semi")
            published.upsert(_hourly_averages(changed, hours), tag=tag, one_per_key=True)
        finally:
            rows.unpersist()

    _each_batch(stream_table(spark, data_dir, "sensor_readings", max_files_per_trigger), process, checkpoint_of(output, data_dir))
    parts = sums.read()
    newest, hours = _newest_and_size(parts)
    closed = published.read()
    if closed is None:  # the sums are older than the table, and nothing has arrived since
        closed = _hourly_averages(parts.where(_passed(newest)), hours)
    return closed if closed_only else closed.unionByName(_hourly_averages(parts.where(~_passed(newest)), hours))


CORRECTED_SENSOR_AVERAGES_SQL = """
WITH r AS (SELECT *, ts_ms - ts_ms % 3600000 AS start_ms, (temperature - 32) * 5 / 9 AS celsius,
                  max(ts_ms) OVER (ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS wm
           FROM sensor_readings),
l AS (SELECT *, coalesce(wm >= start_ms + 3600000 - 1, false) AS late FROM r WHERE temperature IS NOT NULL)
SELECT sensor_id, epoch_ms(start_ms) AS window_start, count(*) FILTER (WHERE NOT late) AS on_time_readings,
       avg(celsius) FILTER (WHERE NOT late) AS published_celsius, count(*) FILTER (WHERE late) AS late_readings,
       avg(celsius) AS corrected_celsius
FROM l GROUP BY sensor_id, start_ms
"""


def unpaid_carts(actions: DataFrame, within_ms: int = PAY_WITHIN_MS) -> DataFrame:
    """Cart events that no payment of the same user follows within ``within_ms``.

    Time is cut into spans of that length.  A cart is paid by the last payment of its own
    span or by the first one of the next, so each span needs just these two.
    """
    known = actions.where("user_id IS NOT NULL").withColumn("span", F.floor(F.col("ts_ms") / within_ms))
    carts = known.where("action = 'cart'").dropDuplicates(["event_id"])
    nothing = F.lit(None).cast("long")
    pays = (known.where("action = 'pay'").select("user_id", F.inline(F.array(
        F.struct("span", F.col("ts_ms").alias("last"), nothing.alias("next")),
        F.struct((F.col("span") - 1).alias("span"), nothing.alias("last"), F.col("ts_ms").alias("next")))))
        .groupBy("user_id", "span").agg(F.max("last").alias("last"), F.min("next").alias("next")))
    deadline = F.col("ts_ms") + within_ms
    paid = F.coalesce(F.col("last") >= F.col("ts_ms"), F.lit(False)) | F.coalesce(F.col("next") <= deadline, F.lit(False))
    return carts.join(pays, ["user_id", "span"], "left").where(~paid).select(
        "event_id", "user_id", F.col("ts_ms").alias("cart_ts_ms"), deadline.alias("deadline_ms"))


def unpaid_carts_stream(carts: DataFrame, pays: DataFrame, within_ms: int = PAY_WITHIN_MS, delay: str = "10 minutes") -> DataFrame:
    """``unpaid_carts`` on two live streams of actions, each cart reported once event time
    has passed its deadline.  State older than that is dropped; so are events later than ``delay``."""
    carts = (carts.where("action = 'cart' AND user_id IS NOT NULL").select("event_id", "user_id", ms_to_timestamp("ts_ms").alias("at"))
             .withWatermark("at", delay).dropDuplicatesWithinWatermark(["event_id"]))
    pays = (pays.where("action = 'pay'").select(F.col("user_id").alias("payer"), ms_to_timestamp("ts_ms").alias("paid_at"))
            .withWatermark("paid_at", delay))
    reach = F.expr(f"payer = user_id AND paid_at >= at AND paid_at <= at + INTERVAL '{within_ms / 1000}' SECOND")
    return carts.join(pays, reach, "left").where("payer IS NULL").select(
        "event_id", "user_id", F.unix_millis("at").alias("cart_ts_ms"), (F.unix_millis("at") + within_ms).alias("deadline_ms"))


def abandoned_carts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Cart events that their user does not pay within 30 minutes.

    While the stream runs, each goes to ``<output>/reports`` when event time passes its
    deadline.  The returned table judges all that has arrived: it takes back reports
    that a late payment settles, and adds carts still open when the input ends.
    """
    output = output or fresh_path(spark, "abandoned_carts")
    reports = unpaid_carts_stream(stream_table(spark, data_dir, "user_actions"), stream_table(spark, data_dir, "user_actions"))
    running = exactly_once_files(reports, f"{output}/reports", checkpoint_of(f"{output}/reports", data_dir), available_now=True)
    history, = histories(spark, data_dir, ["user_actions"], output)
    running.awaitTermination()
    return unpaid_carts(history)


ABANDONED_CARTS_SQL = """
WITH a AS (SELECT DISTINCT ON (event_id) * FROM user_actions WHERE user_id IS NOT NULL)
SELECT event_id, user_id, ts_ms AS cart_ts_ms, ts_ms + 1800000 AS deadline_ms
FROM a AS c WHERE action = 'cart' AND NOT EXISTS (
    SELECT 1 FROM a AS p WHERE p.action = 'pay' AND p.user_id = c.user_id AND p.ts_ms BETWEEN c.ts_ms AND c.ts_ms + 1800000)
"""
