"""Visits: what each user does between arriving and leaving, from three live streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import ms_to_timestamp
from tidemark.jobs.outputs import checkpoint_of
from tidemark.operators.parse import accepted, parse_login
from tidemark.session import fresh_path
from tidemark.sources.tables import stream_table
from tidemark.streaming.checkpoints import aggregates_in_checkpoint
from tidemark.streaming.sinks import exactly_once_files

# Spark joins sessions that touch, so events exactly ten minutes apart share a visit.
GAP = "10 minutes"
COUNTS = ["logins", "failed_logins", "actions", "pays", "messages"]
VISIT = "user_id string, visit_start timestamp, visit_end timestamp, " + ", ".join(f"{c} long" for c in COUNTS)
OPEN_VISIT = ("user_id string, session struct<start: timestamp, end: timestamp>, visit_start timestamp, visit_end timestamp, "
              + ", ".join(f"{c} long" for c in COUNTS))


def _events(rows: DataFrame, user: str, kind: str, detail: Column, time: str = "event_time") -> DataFrame:
    return rows.select(F.col(user).alias("user_id"), F.col(time).alias("event_time"), F.lit(kind).alias("kind"), detail.alias("detail"))


def user_visits(spark: SparkSession, data_dir: str, output: str | None = None, lateness: str = "2 hours",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's visits: runs of logins, actions and chat messages at most ten minutes apart.

    A visit is written to ``<output>`` once the streams are ``lateness`` past its end.  Until then it is in
    the query's state, where a late event may extend it or join it to another; the result has those visits too, as
    the checkpoint holds them.  Events later than ``lateness`` are left out.  Re-sent actions count once.
    """
    output = output or fresh_path(spark, "user_visits")
    checkpoint = checkpoint_of(output, data_dir)

    def live(table: str) -> DataFrame:
        return stream_table(spark, data_dir, table, max_files_per_trigger)

    def timed(table: str) -> DataFrame:
        return live(table).withColumn("event_time", ms_to_timestamp("ts_ms")).withWatermark("event_time", lateness)

    log = accepted(parse_login(live("login_log"), trailing_commas=True), ["user_id", "type", "event_time"])
    logins = _events(log.withWatermark("event_time", lateness), "user_id", "login", F.col("type"))
    acts = timed("user_actions").where("user_id IS NOT NULL").dropDuplicatesWithinWatermark(["event_id"])
    actions = _events(acts, "user_id", "action", F.col("action"))
    messages = _events(timed("chat_messages"), "sender", "message", F.lit(None).cast("string"))

    def count(condition: str) -> Column:
        return F.count(F.when(F.expr(condition), 1))

    visits = logins.unionByName(actions).unionByName(messages).groupBy("user_id", F.session_window("event_time", GAP)).agg(
        F.min("event_time").alias("visit_start"), F.max("event_time").alias("visit_end"),
        count("kind = 'login'").alias("logins"), count("kind = 'login' AND detail = 'fail'").alias("failed_logins"),
        count("kind = 'action'").alias("actions"), count("kind = 'action' AND detail = 'pay'").alias("pays"),
        count("kind = 'message'").alias("messages"))
    columns = ["user_id", "visit_start", "visit_end", *COUNTS]
    exactly_once_files(visits.select(*columns), output, checkpoint, available_now=True).awaitTermination()
    still_open = aggregates_in_checkpoint(spark, checkpoint, "user string, session_start timestamp", OPEN_VISIT)
    return spark.read.schema(VISIT).parquet(output).unionByName(still_open.select(*columns))


USER_VISITS_SQL = """
WITH p AS (SELECT string_split(rtrim(line, ','), ',') AS f FROM login_log),
e AS (SELECT f[1] AS user_id, try_strptime(f[4], '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS t, 'login' AS kind, f[3] AS detail
      FROM p WHERE len(f) = 4 AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      UNION ALL SELECT user_id, epoch_ms(ts_ms), 'action', action FROM (SELECT DISTINCT ON (event_id) * FROM user_actions)
      WHERE user_id IS NOT NULL
      UNION ALL SELECT sender, epoch_ms(ts_ms), 'message', NULL FROM chat_messages),
s AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 10 MINUTE, true) AS starts
      FROM e WHERE t IS NOT NULL),
n AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM s)
SELECT user_id, min(t) AS visit_start, max(t) AS visit_end, count(*) FILTER (kind = 'login') AS logins,
       count(*) FILTER (kind = 'login' AND detail = 'fail') AS failed_logins, count(*) FILTER (kind = 'action') AS actions,
       count(*) FILTER (kind = 'action' AND detail = 'pay') AS pays, count(*) FILTER (kind = 'message') AS messages
FROM n GROUP BY user_id, visit
"""
