"""Jobs over user actions: joins of clicks and browses, keyed counters,
sessions and event-sequence patterns.

Rows with a null ``user_id`` (anonymous) take no part.  A user's rows are
ordered by ``ts_ms`` then ``event_id``; a re-sent event is a separate row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import ms_to_timestamp
from tidemark.operators.joins import interval_join, window_join
from tidemark.operators.patterns import (first_following, optional_previous, repeats,
                                         strict_sequence)
from tidemark.operators.running import running_count
from tidemark.operators.sequences import Stage, find_sequences
from tidemark.operators.windows import session_aggregate, session_ids
from tidemark.sources.tables import read_table

ORDER = ["ts_ms", "event_id"]


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions of known users."""
    return read_table(spark, data_dir, "user_actions").where(F.col("user_id").isNotNull())


def _side(df: DataFrame, action: str, prefix: str) -> DataFrame:
    return df.where(F.col("action") == action).select(
        "user_id", F.col("event_id").alias(f"{prefix}_event_id"), F.col("ts_ms").alias(f"{prefix}_ts_ms"))


def click_browse_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click paired with the same user's browses in the ten minutes up to
    and including the click."""
    df = actions(spark, data_dir)
    out = interval_join(_side(df, "click", "click"), _side(df, "browse", "browse"), ["user_id"],
                        "click_ts_ms", "browse_ts_ms", -600_000, 0)
    return out.select("user_id", "click_event_id", "click_ts_ms", "browse_event_id", "browse_ts_ms")


CLICK_BROWSE_INTERVAL_JOIN_SQL = """
SELECT c.user_id, c.event_id AS click_event_id, c.ts_ms AS click_ts_ms,
       b.event_id AS browse_event_id, b.ts_ms AS browse_ts_ms
FROM user_actions c JOIN user_actions b
  ON c.user_id = b.user_id AND b.ts_ms BETWEEN c.ts_ms - 600000 AND c.ts_ms
WHERE c.action = 'click' AND b.action = 'browse'
"""


def click_browse_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and browses of the same user in the same 5-second window."""
    df = actions(spark, data_dir)
    out = window_join(_side(df, "click", "click"), _side(df, "browse", "browse"), ["user_id"],
                      "click_ts_ms", "browse_ts_ms", 5_000)
    return out.select("user_id", ms_to_timestamp("window_start_ms").alias("window_start"),
                      "click_event_id", "click_ts_ms", "browse_event_id", "browse_ts_ms")


CLICK_BROWSE_WINDOW_JOIN_SQL = """
SELECT c.user_id, epoch_ms(c.ts_ms - c.ts_ms % 5000) AS window_start,
       c.event_id AS click_event_id, c.ts_ms AS click_ts_ms,
       b.event_id AS browse_event_id, b.ts_ms AS browse_ts_ms
FROM user_actions c JOIN user_actions b
  ON c.user_id = b.user_id AND c.ts_ms - c.ts_ms % 5000 = b.ts_ms - b.ts_ms % 5000
WHERE c.action = 'click' AND b.action = 'browse'
"""


def keyed_running_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """A counter per user that emits the user's count after each action.  The
    live form keeps the counter in keyed state
    (``tidemark.streaming.counter.running_counter_stream``)."""
    out = running_count(actions(spark, data_dir), ["user_id"], ORDER, "count")
    return out.select("event_id", "user_id", "count")


KEYED_RUNNING_COUNTER_SQL = """
SELECT event_id, user_id, count(*) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM user_actions WHERE user_id IS NOT NULL
"""


def browse_then_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each browse with the same user's first later click, other actions skipped."""
    df = actions(spark, data_dir)
    out = first_following(df, ["user_id"], ORDER, F.col("action") == "browse",
                          F.col("action") == "click", ["event_id", "ts_ms"])
    return out.select("user_id", F.col("event_id").alias("browse_event_id"),
                      F.col("then_event_id").alias("click_event_id"),
                      F.col("ts_ms").alias("browse_ts_ms"), F.col("then_ts_ms").alias("click_ts_ms"))


BROWSE_THEN_CLICK_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, event_id) AS rn
           FROM user_actions WHERE user_id IS NOT NULL),
n AS (SELECT user_id, rn, event_id, ts_ms, action,
             min(CASE WHEN action = 'click' THEN {'t': ts_ms, 'e': event_id} END)
               OVER (PARTITION BY user_id ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nx
      FROM o)
SELECT user_id, event_id AS browse_event_id, nx.e AS click_event_id, ts_ms AS browse_ts_ms,
       nx.t AS click_ts_ms
FROM n WHERE action = 'browse' AND nx IS NOT NULL
"""


def cart_or_pay_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two directly consecutive actions of a user that are each cart or pay."""
    df = actions(spark, data_dir)
    stage = F.col("action").isin("cart", "pay")
    out = strict_sequence(df, ["user_id"], ORDER, [stage, stage], ["event_id", "action"])
    return out.select("user_id", F.col("s0_event_id").alias("first_event_id"),
                      F.col("s0_action").alias("first_action"),
                      F.col("s1_event_id").alias("second_event_id"),
                      F.col("s1_action").alias("second_action"))


CART_OR_PAY_PAIRS_SQL = """
WITH o AS (SELECT user_id, event_id, action,
                  lag(event_id) OVER w AS pe, lag(action) OVER w AS pa
           FROM user_actions WHERE user_id IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, event_id))
SELECT user_id, pe AS first_event_id, pa AS first_action, event_id AS second_event_id,
       action AS second_action
FROM o WHERE action IN ('cart', 'pay') AND pa IN ('cart', 'pay')
"""


def browse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of two to four browses by one user, other actions skipped, every
    run length emitted."""
    df = actions(spark, data_dir)
    out = repeats(df, ["user_id"], ORDER, F.col("action") == "browse", 2, 4, ["event_id"])
    return out.select("user_id", "first_event_id", F.col("length").cast("int"), "last_event_id")


BROWSE_REPEATS_SQL = """
WITH b AS (SELECT user_id, event_id,
                  lead(event_id, 1) OVER w AS n1, lead(event_id, 2) OVER w AS n2,
                  lead(event_id, 3) OVER w AS n3
           FROM user_actions WHERE user_id IS NOT NULL AND action = 'browse'
           WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, event_id))
SELECT user_id, event_id AS first_event_id, 2 AS length, n1 AS last_event_id FROM b WHERE n1 IS NOT NULL
UNION ALL SELECT user_id, event_id, 3, n2 FROM b WHERE n2 IS NOT NULL
UNION ALL SELECT user_id, event_id, 4, n3 FROM b WHERE n3 IS NOT NULL
"""


def optional_cart_then_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pay as a match without a cart, and also with the cart directly
    before it when there is one."""
    df = actions(spark, data_dir)
    out = optional_previous(df, ["user_id"], ORDER, F.col("action") == "pay",
                            F.col("action") == "cart", ["event_id"])
    return out.select("user_id", F.col("opt_event_id").alias("cart_event_id"),
                      F.col("main_event_id").alias("pay_event_id"))


OPTIONAL_CART_THEN_PAY_SQL = """
WITH o AS (SELECT user_id, event_id, action, lag(event_id) OVER w AS pe, lag(action) OVER w AS pa
           FROM user_actions WHERE user_id IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, event_id))
SELECT user_id, CAST(NULL AS BIGINT) AS cart_event_id, event_id AS pay_event_id FROM o WHERE action = 'pay'
UNION ALL
SELECT user_id, pe, event_id FROM o WHERE action = 'pay' AND pa = 'cart'
"""


def user_session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each user's distinct events split by more than ten minutes
    of inactivity, with counts of each action type."""
    events = actions(spark, data_dir).dropDuplicates(["event_id"])
    counts = [F.count(F.lit(1)).alias("events")] + [
        F.count(F.when(F.col("action") == a, 1)).alias(n)
        for a, n in [("browse", "browses"), ("click", "clicks"), ("cart", "carts"), ("pay", "pays")]]
    out = session_aggregate(events, ["user_id"], "ts_ms", 600_000, counts, tiebreak=["event_id"])
    return out.select("user_id", ms_to_timestamp("session_start").alias("session_start"),
                      ms_to_timestamp("session_end").alias("session_end"),
                      "events", "browses", "clicks", "carts", "pays")


USER_SESSION_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM user_actions WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id) <= 600000
                     THEN 0 ELSE 1 END AS nw FROM e),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_id, epoch_ms(min(ts_ms)) AS session_start, epoch_ms(max(ts_ms) + 600000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE action = 'browse') AS browses,
       count(*) FILTER (WHERE action = 'click') AS clicks, count(*) FILTER (WHERE action = 'cart') AS carts,
       count(*) FILTER (WHERE action = 'pay') AS pays
FROM s GROUP BY user_id, sid
"""


def daily_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many user sessions got from browsing to clicking, to the cart and to
    payment, in this order.  A session counts on the day it starts."""
    events = actions(spark, data_dir).dropDuplicates(["event_id"])
    rows = session_ids(events, ["user_id"], "ts_ms", 600_000, ["event_id"], "session")
    session, at = Window.partitionBy("user_id", "session"), F.struct("ts_ms", "event_id")
    reached = F.lit(True)
    for action in ("browse", "click", "cart", "pay"):  # the first such event after the stage before
        rows = rows.withColumn(action, F.min(F.when((F.col("action") == action) & reached, at)).over(session))
        reached = at > F.col(action)
    sessions = rows.groupBy("user_id", "session").agg(
        F.min("ts_ms").alias("start"), *[F.max(F.col(a).isNotNull().cast("int")).alias(a) for a in ("browse", "click", "cart", "pay")])
    return sessions.groupBy(F.to_date(ms_to_timestamp("start")).alias("day")).agg(
        F.count("*").alias("sessions"), F.sum("browse").alias("browsed"), F.sum("click").alias("clicked"),
        F.sum("cart").alias("carted"), F.sum("pay").alias("paid"))


DAILY_PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM user_actions WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id) <= 600000
                     THEN 0 ELSE 1 END AS nw FROM e),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f),
l AS (SELECT min(ts_ms) AS start, string_agg(CASE action WHEN 'browse' THEN 'b' WHEN 'click' THEN 'c'
             WHEN 'cart' THEN 'k' WHEN 'pay' THEN 'p' ELSE '-' END, '' ORDER BY ts_ms, event_id) AS path
      FROM s GROUP BY user_id, sid)
SELECT CAST(epoch_ms(start) AS DATE) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE path LIKE '%b%') AS browsed, count(*) FILTER (WHERE path LIKE '%b%c%') AS clicked,
       count(*) FILTER (WHERE path LIKE '%b%c%k%') AS carted, count(*) FILTER (WHERE path LIKE '%b%c%k%p%') AS paid
FROM l GROUP BY ALL
"""


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ways to a payment: two to four views (browse or click) or none, directly after them a cart
    action, then the user's next payment, all in less than 30 minutes.  A re-sent event counts once."""
    action = F.col("action")
    found = find_sequences(actions(spark, data_dir).dropDuplicates(["event_id"]), ["user_id"], ORDER, [
        Stage("views", (action == "browse") | (action == "click"), times=(2, 4), optional=True),
        Stage("cart", action == "cart", strict=True),
        Stage("pay", action == "pay"),
    ], ["event_id", "ts_ms"], within=("ts_ms", 1_800_000))
    start = [F.coalesce(f"views_first_{c}", f"cart_first_{c}") for c in ("event_id", "ts_ms")]
    return found.select(F.col("cart_first_event_id").alias("cart_event_id"), F.col("views_count").alias("views"),
                        start[0].alias("first_event_id"), F.col("pay_first_event_id").alias("pay_event_id"),
                        (F.col("pay_first_ts_ms") - start[1]).alias("duration_ms"))


PURCHASE_PATHS_SQL = """
WITH e AS (SELECT event_id, any_value(user_id) AS user_id, any_value(ts_ms) AS ts_ms, any_value(action) AS action
           FROM user_actions WHERE user_id IS NOT NULL GROUP BY event_id),
o AS (SELECT *, row_number() OVER w AS rn FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, event_id)),
c AS (SELECT *, min(CASE WHEN action = 'pay' THEN {'t': ts_ms, 'e': event_id} END)
                  OVER (PARTITION BY user_id ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS pay FROM o),
v AS (SELECT user_id, rn, n.n, lag(event_id, n.n - 1) OVER w AS first_id, lag(ts_ms, n.n - 1) OVER w AS first_ms
      FROM o, (VALUES (2), (3), (4)) n(n) WHERE action IN ('browse', 'click')
      WINDOW w AS (PARTITION BY user_id, n.n ORDER BY rn)),
m AS (SELECT event_id, 0 AS views, event_id AS first_id, ts_ms AS first_ms, pay FROM c WHERE action = 'cart'
      UNION ALL
      SELECT c.event_id, v.n, v.first_id, v.first_ms, c.pay
      FROM c JOIN v ON c.user_id = v.user_id AND c.rn = v.rn + 1 WHERE c.action = 'cart' AND v.first_id IS NOT NULL)
SELECT event_id AS cart_event_id, views, first_id AS first_event_id, pay.e AS pay_event_id, pay.t - first_ms AS duration_ms
FROM m WHERE pay.t - first_ms < 1800000
"""
