"""Text, CSV and generated sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, in column ``value``."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """An unbounded feed of lines: every new file in ``landing_dir`` is a batch."""
    return spark.readStream.text(landing_dir)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             header: bool = True, reject_column: str | None = None) -> DataFrame:
    """Read CSV files with a declared schema, binding fields by position.

    With ``reject_column`` set, lines that do not fit the schema are kept with
    null fields and their raw text in that column; otherwise such a line fails
    the job.
    """
    reader = spark.read.option("header", header).option("enforceSchema", True)
    if reject_column:
        schema = T.StructType(schema.fields + [T.StructField(reject_column, T.StringType())])
        reader = (reader.option("mode", "PERMISSIVE")
                  .option("columnNameOfCorruptRecord", reject_column))
    else:
        reader = reader.option("mode", "FAILFAST")
    return reader.schema(schema).csv(path)


def from_rows(spark: SparkSession, rows: list[tuple], schema: str | T.StructType,
              position: str = "pos") -> DataFrame:
    """A literal table (lookup or control input) with its rows' 0-based
    ``position``, so order-sensitive operators can order by it."""
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               T.StructType([T.StructField(position, T.LongType(), False)]
                                            + list(_as_struct(spark, schema).fields)))
    return df


def _as_struct(spark: SparkSession, schema: str | T.StructType) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def sequence(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Integers from ``first`` to ``last``, both included, in column ``value``."""
    return spark.range(first, last + 1).select(F.col("id").alias("value"))


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """String records of a message-broker topic as a stream, from the latest
    offset by default.  Needs the Spark Kafka connector on the classpath.

    Output: ``key`` and ``value`` as strings, with ``topic``, ``partition``,
    ``offset`` and ``timestamp``.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                      "partition", "offset", "timestamp")
