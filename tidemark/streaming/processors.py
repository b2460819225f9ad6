"""User logic per key with named states and any number of timers.

The logic is a subclass of Spark's ``StatefulProcessor``: ``init`` names its value, list and map
states, ``handleInputRows`` gets a key's new rows, and ``handleExpiredTimer`` runs once for each
timer that the watermark has passed.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def process_keys(stream: DataFrame, keys: list[str], processor: StatefulProcessor, output: str) -> DataFrame:
    """The rows with schema ``output`` that ``processor`` gives for each key of ``stream``, which
    needs a watermark.  Start the query within ``named_states``."""
    return stream.groupBy(*keys).transformWithState(processor, output, "append", "eventTime")


@contextmanager
def named_states(spark: SparkSession):
    """Queries started within keep their state in RocksDB, the one store that has named states.
    A query keeps the setting it was started with; the session gets its own back."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKS_DB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)
