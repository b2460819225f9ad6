"""What a stopped stream query holds in its checkpoint, read as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sinks import fs


def aggregates_in_checkpoint(spark: SparkSession, checkpoint: str, key: str, value: str, operator: int = 0) -> DataFrame:
    """The groups that a streaming aggregation holds after its last committed batch.

    ``key`` and ``value`` are schemas that name the fields of a group's state in their order; the
    state itself names them after functions, so that two counts share a name.  ``operator`` counts the query's
    stateful steps from its end.  A query that has not committed any batch gives no rows.
    """
    both = f"{key}, {value}"
    if not any(name.isdigit() for name in fs.list_names(spark, f"{checkpoint}/commits")):
        return spark.createDataFrame([], both)
    state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    return state.select(F.col("key").cast(T.StructType.fromDDL(key)).alias("key"),
                        F.col("value").cast(T.StructType.fromDDL(value)).alias("value")).select("key.*", "value.*")
