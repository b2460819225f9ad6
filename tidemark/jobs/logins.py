"""Jobs over the raw login log: parsing with a reject output, and detection of
three consecutive failed logins within one minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.parse import accepted, parse_login, rejected
from tidemark.operators.patterns import strict_sequence
from tidemark.sources.tables import read_table

EVENT_COLUMNS = ["line_no", "user_id", "ip", "type", "event_time"]


def parsed_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The login log with typed fields and a ``valid`` flag."""
    return parse_login(read_table(spark, log_dir, "login_log"))


def login_event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed login events of every valid line; ``login_rejects`` gives the rest."""
    return accepted(parsed_log(spark, data_dir), EVENT_COLUMNS)


def login_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine output: ``line_no`` and raw ``line`` of every invalid line."""
    return rejected(parsed_log(spark, data_dir))


LOGIN_REJECTS_SQL = """
WITH p AS (SELECT line_no, line, string_split(line, ',') AS f FROM login_log)
SELECT line_no, line FROM p
WHERE NOT (len(f) = 4 AND line <> ''
           AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""

_VALID_EVENTS = """
WITH p AS (SELECT line_no, string_split(line, ',') AS f, line FROM login_log),
v AS (SELECT line_no, f[1] AS user_id, f[2] AS ip, f[3] AS type,
             try_strptime(f[4], '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS event_time
      FROM p WHERE len(f) = 4 AND line <> ''
        AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
e AS (SELECT * FROM v WHERE event_time IS NOT NULL)
"""
LOGIN_EVENT_PARSE_SQL = _VALID_EVENTS + "SELECT line_no, user_id, ip, type, event_time FROM e"


def detect_failed_logins(alerts_source: DataFrame) -> DataFrame:
    """Three consecutive failures (type exactly ``fail``) of one user, ordered
    by time then line number, with the third less than 60 s after the first;
    matches overlap.  Input: parsed login events."""
    events = accepted(alerts_source, EVENT_COLUMNS)
    fail = F.col("type") == "fail"
    out = strict_sequence(events, ["user_id"], ["event_time", "line_no"], [fail, fail, fail],
                          ["line_no", "event_time", "ip"],
                          within=("event_time", F.expr("INTERVAL 60 SECONDS")))
    return out.select("user_id", F.col("s0_line_no").alias("first_line_no"),
                      F.col("s2_line_no").alias("third_line_no"),
                      F.col("s0_event_time").alias("first_time"),
                      F.col("s2_event_time").alias("third_time"), F.col("s2_ip").alias("third_ip"))


def failed_login_alerts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Entry point: read the log at ``log_dir``, parse it, detect alerts."""
    return detect_failed_logins(parsed_log(spark, log_dir))


FAILED_LOGIN_ALERTS_SQL = _VALID_EVENTS + """,
o AS (SELECT *, lag(type, 1) OVER w AS t1, lag(type, 2) OVER w AS t2,
             lag(line_no, 2) OVER w AS l2, lag(event_time, 2) OVER w AS e2
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time, line_no))
SELECT user_id, l2 AS first_line_no, line_no AS third_line_no, e2 AS first_time,
       event_time AS third_time, ip AS third_ip
FROM o WHERE type = 'fail' AND t1 = 'fail' AND t2 = 'fail' AND event_time - e2 < INTERVAL 60 SECONDS
"""


def latest_alert_per_user(alerts: DataFrame) -> DataFrame:
    """Per user: number of alerts and the latest alert's third time and ip."""
    latest = F.max_by(F.struct("third_time", "third_ip"), F.struct("third_time", "third_line_no"))
    return (alerts.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("alerts"), latest.alias("_l"))
            .select("user_id", "alerts", F.col("_l.third_time").alias("last_time"),
                    F.col("_l.third_ip").alias("last_ip")))


def login_alert_latest(spark: SparkSession, data_dir: str, table_path: str | None = None
                       ) -> DataFrame:
    """Upsert each user's alert count and latest alert into a keyed table and
    return the table's content.  Re-running replaces rows by ``user_id``, so a
    restart never counts an alert twice."""
    from tidemark.session import fresh_path
    from tidemark.sinks.keyed_table import KeyedTable

    table = KeyedTable(spark, table_path or fresh_path(spark, "login_alert_latest"), ["user_id"])
    table.upsert(latest_alert_per_user(failed_login_alerts(spark, data_dir)))
    return table.read().select("user_id", "alerts", "last_time", "last_ip")


LOGIN_ALERT_LATEST_SQL = FAILED_LOGIN_ALERTS_SQL.replace(
    "SELECT user_id, l2 AS first_line_no", ", a AS (SELECT user_id, l2 AS first_line_no", 1) + """)
SELECT user_id, count(*) AS alerts, max(third_time) AS last_time,
       arg_max(third_ip, (third_time, third_line_no)) AS last_ip
FROM a GROUP BY user_id
"""
