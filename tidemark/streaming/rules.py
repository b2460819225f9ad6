"""The keyword-rule filter on a live message stream.

Rules are a small table that changes while the stream runs.  Every micro-batch
re-reads the current rules and applies the rule in force at each message's time
(``tidemark.jobs.chat.keyword_filter``), so a new rule applies to later
messages without restarting the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.jobs.chat import INITIAL_KEYWORD, keyword_filter
from tidemark.streaming.batches import CommittedBatches

OUTPUT_SCHEMA = "msg_id bigint, ts_ms bigint, rule_id bigint, keyword string"


def start_keyword_filter(spark: SparkSession, messages: DataFrame, load_rules: Callable[[], DataFrame],
                         output: str, checkpoint: str, initial: str | None = INITIAL_KEYWORD,
                         available_now: bool = False) -> tuple[StreamingQuery, CommittedBatches]:
    """Start the filter; ``load_rules()`` returns the current rules table."""
    out = CommittedBatches(spark, output)

    def process(batch: DataFrame, batch_id: int) -> None:
        out.write(keyword_filter(batch, load_rules(), initial), batch_id)

    writer = (messages.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 seconds")
    return writer.start(), out
