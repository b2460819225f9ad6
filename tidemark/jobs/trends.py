"""The words that a live chat uses most, hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import align_ms, ms_to_timestamp
from tidemark.jobs.outputs import checkpoint_of
from tidemark.operators.lateness import max_before
from tidemark.session import fresh_path
from tidemark.sinks.commits import batch_tag
from tidemark.sources.tables import stream_table
from tidemark.streaming.batches import CommittedBatches

HOUR_MS = 3_600_000
DELAY_MS = 5_001
REVISED_FOR_MS = 30 * 60_000
TOP = 10

OPEN_HOURS = "start_ms long, word string, count long, late long, newest_ms long"
PUBLISHED = "start_ms long, top array<struct<count:bigint,word:string>>, late long, revision long"


def _passed(watermark: Column, after_end_ms: int = 0) -> Column:
    """Whether a watermark has reached the last millisecond of the row's hour, or so much later."""
    return F.coalesce(watermark >= F.col("start_ms") + (HOUR_MS - 1 + after_end_ms), F.lit(False))


def _top_words(hours: DataFrame) -> DataFrame:
    """One row per hour that has words: ``top``, its most frequent words in order, and its late messages."""
    by_word = hours.groupBy("start_ms", "word").agg(F.sum("count").alias("count"), F.sum("late").alias("late"))
    # only the leading words of each task are moved
    rank = F.expr("row_number() OVER (PARTITION BY start_ms ORDER BY count DESC, word)")
    top = (by_word.where("word IS NOT NULL").withColumn("rank", rank).where(F.col("rank") <= TOP).groupBy("start_ms")
           .agg(F.array_sort(F.collect_list(F.struct("rank", "count", "word"))).alias("top")))
    late = by_word.where("word IS NULL").select("start_ms", "late")
    return top.join(late, "start_ms").select(
        "start_ms", F.transform("top", lambda t: F.struct(t["count"].alias("count"), t["word"].alias("word"))).alias("top"), "late")


def trending_words(spark: SparkSession, data_dir: str, output: str | None = None, closed_only: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The ten most frequent words of each hour of chat.

    An hour is published below ``<output>/published`` once the watermark, five seconds behind the
    newest message, has passed its end.  Messages that come later revise it for 30 minutes; those that
    come after that are kept whole below ``<output>/expired``.  Only hours that may still change are carried
    from one micro-batch to the next, so neither state nor work grows with the age of the stream.
    ``closed_only`` leaves out hours that are not published yet.
    """
    output = output or fresh_path(spark, "trending_words")
    expired, published, state = (CommittedBatches(spark, f"{output}/{name}") for name in ("expired", "published", "open_hours"))

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch, batch_id)
        before = state.last(OPEN_HOURS, without=tag)
        newest = before.agg(F.max("newest_ms")).first()[0]
        known = F.lit(newest).cast("long")
        rows = (max_before(batch, ["msg_id"], "ts_ms", "before").withColumn("start_ms", align_ms(F.col("ts_ms"), HOUR_MS))
                .withColumn("watermark", F.greatest("before", known) - DELAY_MS).persist())
        try:
            now = F.greatest(F.lit(rows.agg(F.max("ts_ms")).first()[0]).cast("long"), known)
            too_late = _passed(F.col("watermark"), REVISED_FOR_MS)
            expired.write(rows.where(too_late).select(*batch.columns), batch_id)
            counted = rows.where(~too_late & F.col("body").isNotNull())
            words = (counted.select("start_ms", F.explode(F.split("body", " ", -1)).alias("word")).where("word != ''")
                     .groupBy("start_ms", "word").agg(F.count("*").alias("count"), F.lit(0).cast("long").alias("late")))
            messages = counted.groupBy("start_ms").agg(F.count(F.when(_passed(F.col("watermark")), 1)).alias("late")).select(
                "start_ms", F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("count"), "late")
            hours = (before.where("start_ms IS NOT NULL").drop("newest_ms").unionByName(words).unionByName(messages)
                     .groupBy("start_ms", "word").agg(F.sum("count").alias("count"), F.sum("late").alias("late")))
            changed = messages.select("start_ms", F.lit(True).alias("changed")).distinct()
            due = hours.where(_passed(now - DELAY_MS)).join(changed, "start_ms", "left").where(
                F.col("changed") | ~_passed(known - DELAY_MS))
            published.write(_top_words(due).withColumn("revision", F.lit(published.log.next_version()).cast("long")), batch_id)
            left = hours.where(~_passed(now - DELAY_MS, REVISED_FOR_MS)).withColumn("newest_ms", F.lit(None).cast("long"))
            state.write(left.unionByName(spark.range(1).select(now.alias("newest_ms")), allowMissingColumns=True), batch_id)
        finally:
            rows.unpersist()

    messages = stream_table(spark, data_dir, "chat_messages", max_files_per_trigger)
    (messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_of(output, data_dir))
     .trigger(availableNow=True).start().awaitTermination())
    revisions = published.read(PUBLISHED)
    hours = (revisions if revisions is not None else spark.createDataFrame([], PUBLISHED)).groupBy("start_ms").agg(
        F.max_by(F.struct("top", "late"), "revision").alias("r")).select("start_ms", "r.*")
    if not closed_only:
        still_open = state.last(OPEN_HOURS)
        newest = still_open.agg(F.max("newest_ms")).first()[0]
        hours = hours.union(_top_words(still_open.where(
            F.col("start_ms").isNotNull() & ~_passed(F.lit(newest).cast("long") - DELAY_MS))))
    return hours.select("start_ms", "late", F.posexplode("top").alias("place", "t")).select(
        ms_to_timestamp("start_ms").alias("hour_start"), (F.col("place") + 1).alias("rank"), "t.word", "t.count",
        F.col("late").alias("late_messages"))


TRENDING_WORDS_SQL = """
WITH m AS (SELECT *, ts_ms - ts_ms % 3600000 AS s,
                  max(ts_ms) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS watermark
           FROM chat_messages),
a AS (SELECT s, body, coalesce(watermark >= s + 3599999, false) AS late
      FROM m WHERE body IS NOT NULL AND NOT coalesce(watermark >= s + 3599999 + 1800000, false)),
w AS (SELECT s, word, count(*) AS count FROM (SELECT s, unnest(string_split(body, ' ')) AS word FROM a) WHERE word <> '' GROUP BY s, word),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY count DESC, word) AS rank FROM w),
l AS (SELECT s, count(*) FILTER (late) AS late_messages FROM a GROUP BY s)
SELECT epoch_ms(s) AS hour_start, rank, word, count, late_messages FROM r JOIN l USING (s) WHERE rank <= 10
"""
