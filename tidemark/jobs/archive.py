"""An archive of the live login log by day, with a manifest of what it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.outputs import checkpoint_of
from tidemark.operators.parse import accepted, parse_login
from tidemark.session import fresh_path
from tidemark.sources.tables import stream_table
from tidemark.streaming.batches import CommittedBatches

ARCHIVED = "day date, line_no long, user_id string, ip string, type string, event_time timestamp"
BY_USER = "day date, user_id string, lines long, fails long"
MANIFEST = "day date, lines long, fails long, users long, version long"


def count_by_user(archived: DataFrame) -> DataFrame:
    """Lines and failed logins of each day and user."""
    return archived.groupBy("day", "user_id").agg(F.count("*").alias("lines"), F.count(F.when(F.col("type") == "fail", 1)).alias("fails"))


def summarize_days(by_user: DataFrame) -> DataFrame:
    """One manifest row per day from the counts of several batches."""
    users = by_user.groupBy("day", "user_id").agg(F.sum("lines").alias("lines"), F.sum("fails").alias("fails"))
    return users.groupBy("day").agg(F.sum("lines").alias("lines"), F.sum("fails").alias("fails"), F.count("*").alias("users"))


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """All archived logins that are published."""
    return CommittedBatches(spark, output).part("archive", ARCHIVED)


def read_manifest(spark: SparkSession, output: str) -> DataFrame:
    """Lines, failed logins and distinct users of each archived day."""
    rows = CommittedBatches(spark, output).part("manifest", MANIFEST)
    newest = rows.groupBy("day").agg(F.max_by(F.struct("lines", "fails", "users"), "version").alias("r"))
    return newest.select("day", "r.*")


def daily_login_archive(spark: SparkSession, data_dir: str, output: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive the valid lines of the login log under the UTC day of their time; returns the manifest.

    Each micro-batch fills a folder of its own with its archived lines and the manifest rows of the days it
    touches, and one commit publishes them together.  A batch that fails leaves nothing visible, and its replay
    publishes it once.  Distinct users are counted from one row per day, user and batch, not from the archive.
    """
    output = output or fresh_path(spark, "login_archive")
    batches = CommittedBatches(spark, output)

    def process(batch: DataFrame, batch_id: int) -> None:
        def fill(folder: str, version: int) -> None:
            log = accepted(parse_login(batch, trailing_commas=True), ["line_no", "user_id", "ip", "type", "event_time"])
            # days are kept together, so a reader of some days skips the rest of each file
            day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("event_time") / 86_400).cast("int"))
            log.select(day.alias("day"), "*").sortWithinPartitions("day").write.parquet(f"{folder}/archive")
            count_by_user(spark.read.schema(ARCHIVED).parquet(f"{folder}/archive")).write.parquet(f"{folder}/by_user")
            new = spark.read.schema(BY_USER).parquet(f"{folder}/by_user")
            first, last = new.agg(F.min("day"), F.max("day")).first()
            earlier = batches.part("by_user", BY_USER).where(F.col("day").between(F.lit(first), F.lit(last)))
            touched = earlier.join(new.select("day").distinct(), "day", "left_semi")
            summarize_days(new.unionByName(touched)).withColumn("version", F.lit(version).cast("long")).write.parquet(f"{folder}/manifest")

        batches.publish(batch, batch_id, fill)

    (stream_table(spark, data_dir, "login_log", max_files_per_trigger).writeStream.foreachBatch(process)
     .option("checkpointLocation", checkpoint_of(output, data_dir)).trigger(availableNow=True).start().awaitTermination())
    return read_manifest(spark, output)


DAILY_LOGIN_ARCHIVE_SQL = """
WITH p AS (SELECT string_split(rtrim(line, ','), ',') AS f FROM login_log),
e AS (SELECT f[1] AS user_id, f[3] AS type, try_strptime(f[4], '%Y-%m-%d %H:%M:%S')::DATE AS day
      FROM p WHERE len(f) = 4 AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT day, count(*) AS lines, count(*) FILTER (type = 'fail') AS fails, count(DISTINCT user_id) AS users
FROM e WHERE day IS NOT NULL GROUP BY day
"""
