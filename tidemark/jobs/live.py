"""Jobs over several live streams, or a live table that SQL queries.

A late message, rule or switch counts at its own time, so it can change what earlier
batches said.  These jobs therefore publish what arrives exactly once, as history, and
judge the history; any interleaving and any split into batches give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.chat import keyword_filter
from tidemark.jobs.logins import FAILED_LOGIN_ALERTS_SQL, detect_failed_logins
from tidemark.jobs.outputs import checkpoint_of
from tidemark.operators.control import timed_gate
from tidemark.operators.joins import interval_join
from tidemark.operators.parse import parse_login, parse_shares
from tidemark.plans.scan import BUCKET, Agg, order_input, prefix_scan
from tidemark.session import fresh_path
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sources.tables import SCHEMAS, stream_table
from tidemark.streaming.sinks import exactly_once_files, upsert_stream

DAY_MS = 24 * 3_600_000
# A share record: id, whole total and plain decimal, between single spaces.
SHARE_LINE = r"\A[^ ]* -?[0-9]+ -?[0-9]+([.][0-9]+)? *\z"


def histories(spark: SparkSession, data_dir: str, tables: list[str], output: str) -> list[DataFrame]:
    """Read ``tables`` as streams side by side into folders below ``output``; returns all
    that has arrived so far, in this run and earlier ones."""
    running = [exactly_once_files(stream_table(spark, data_dir, t), f"{output}/{t}", checkpoint_of(f"{output}/{t}", data_dir),
                                  available_now=True) for t in tables]
    for query in running:
        query.awaitTermination()
    return [spark.read.schema(SCHEMAS[t]).parquet(f"{output}/{t}") for t in tables]


def gated_readings_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Readings that pass their sensor's gate, with readings and switch commands
    arriving on two streams."""
    output = output or fresh_path(spark, "gated_readings")
    readings, switches = histories(spark, data_dir, ["sensor_readings", "sensor_switches"], output)
    passed = timed_gate(readings, switches, "sensor_id", "ts_ms", "issued_ms", "duration_ms")
    return passed.select("seq", "sensor_id", "ts_ms", "temperature")


def keyword_rule_filter_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Messages that contain the keyword in force at their time, with messages and rules
    arriving on two streams."""
    output = output or fresh_path(spark, "keyword_filter")
    return keyword_filter(*histories(spark, data_dir, ["chat_messages", "keyword_rules"], output))


def share_ranking(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """All shares ranked by their total, from an SQL query over the live share records.

    The query keeps one row per share up to date; lines that are no share record go to
    ``<output>/rejects``.  Equal totals share a rank and the next ranks are skipped.
    """
    output = output or fresh_path(spark, "share_ranking")
    lines = stream_table(spark, data_dir, "share_lines")
    valid = F.coalesce(F.col("line").rlike(SHARE_LINE), F.lit(False))
    parsed = parse_shares(lines.withColumn("record", valid))
    parsed.where("record AND valid").createOrReplaceTempView("live_shares")
    totals = spark.sql("""
        SELECT id, count(*) AS records, CAST(sum(CAST(total AS DECIMAL(28, 0))) AS DECIMAL(38, 0)) AS total_sum,
               sum(total * per) AS weighted
        FROM live_shares GROUP BY id""")
    table = KeyedTable(spark, f"{output}/totals", ["id"], keep_versions=2)
    # the rejects come first: they refuse an output of another input before its totals change
    running = [exactly_once_files(parsed.where("NOT (record AND valid)").select("line_no", "line"), f"{output}/rejects",
                                  checkpoint_of(f"{output}/rejects", data_dir), available_now=True),
               upsert_stream(totals, table, checkpoint_of(f"{output}/totals", data_dir), output_mode="update", available_now=True)]
    for query in running:
        query.awaitTermination()
    shares = table.read()
    sums = order_input(shares.groupBy("total_sum").agg(F.count("*").alias("ids")), ["total_sum"])
    larger = prefix_scan(sums, [], [Agg("larger", "sum", F.col("ids"))], inclusive=False, descending=True).drop(BUCKET)
    return shares.join(larger.drop("ids"), "total_sum").select(
        "id", "records", "total_sum",
        F.when(F.col("total_sum") != 0, F.col("weighted") / F.col("total_sum").cast("double")).alias("average_per"),
        (F.coalesce("larger", F.lit(0)) + 1).alias("rank"))


SHARE_RANKING_SQL = """
WITH f AS (SELECT string_split(rtrim(line, ' '), ' ') AS f FROM share_lines
           WHERE regexp_full_match(line, '[^ ]* -?[0-9]+ -?[0-9]+([.][0-9]+)? *')),
v AS (SELECT f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS total, CAST(f[3] AS DOUBLE) AS per FROM f),
t AS (SELECT id, count(*) AS records, sum(total) AS total_sum, sum(total * per) AS weighted
      FROM v WHERE total IS NOT NULL GROUP BY id)
SELECT id, records, CAST(total_sum AS DECIMAL(38, 0)) AS total_sum,
       weighted / nullif(CAST(total_sum AS DOUBLE), 0) AS average_per, rank() OVER (ORDER BY total_sum DESC) AS rank
FROM t
"""


def login_alert_followup(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """For each failed-login alert, the user's actions in the 24 hours after it, with the
    login log and the actions arriving on two streams.  An alert without any is kept."""
    output = output or fresh_path(spark, "login_followup")
    log, events = histories(spark, data_dir, ["login_log", "user_actions"], output)
    alerts = detect_failed_logins(parse_login(log)).select(
        F.col("third_line_no").alias("alert_line_no"), "user_id", F.col("third_time").alias("alert_time"))
    acts = events.where("user_id IS NOT NULL").dropDuplicates(["event_id"]).select("user_id", "ts_ms", "action")
    pairs = interval_join(alerts.withColumn("alert_ms", F.unix_millis("alert_time")), acts, ["user_id"], "alert_ms", "ts_ms", 0, DAY_MS)
    found = pairs.groupBy("alert_line_no").agg(F.count("*").alias("actions"), F.count(F.when(F.col("action") == "pay", 1)).alias("pays"),
                                               F.min("ts_ms").alias("first_action_ms"))
    return alerts.join(found, "alert_line_no", "left").select(
        "alert_line_no", "user_id", "alert_time", F.coalesce("actions", F.lit(0)).alias("actions"),
        F.coalesce("pays", F.lit(0)).alias("pays"), "first_action_ms")


LOGIN_ALERT_FOLLOWUP_SQL = f"""
WITH alert AS ({FAILED_LOGIN_ALERTS_SQL}),
a AS (SELECT DISTINCT ON (event_id) * FROM user_actions)
SELECT third_line_no AS alert_line_no, alert.user_id, third_time AS alert_time, count(event_id) AS actions,
       count(event_id) FILTER (WHERE action = 'pay') AS pays, min(ts_ms) AS first_action_ms
FROM alert LEFT JOIN a ON a.user_id = alert.user_id
     AND ts_ms BETWEEN epoch_ms(third_time) AND epoch_ms(third_time) + 86400000
GROUP BY ALL
"""
