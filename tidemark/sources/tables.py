"""The raw tables of the keyed event jobs, each with a fixed schema.

Tables are stored as one Parquet file (or folder) per table below a data folder.
Schemas are declared, never inferred, so a job fails early on a changed input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sinks import fs

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LINE_SCHEMA = _schema(("line_no", _L), ("line", _S))

SCHEMAS: dict[str, T.StructType] = {
    "sensor_readings": _schema(("seq", _L), ("sensor_id", _S), ("ts_ms", _L),
                               ("temperature", _D), ("received_at", T.TimestampType())),
    "sensor_switches": _schema(("seq", _L), ("sensor_id", _S), ("issued_ms", _L),
                               ("duration_ms", _L)),
    "user_actions": _schema(("event_id", _L), ("user_id", _S), ("ts_ms", _L), ("action", _S)),
    "chat_messages": _schema(("msg_id", _L), ("ts_ms", _L), ("sender", _S), ("body", _S),
                             ("tags", _S)),
    "keyword_rules": _schema(("rule_id", _L), ("ts_ms", _L), ("keyword", _S)),
    "blocked_terms": _schema(("term_id", _L), ("term", _S)),
    "login_log": LINE_SCHEMA,
    "share_lines": LINE_SCHEMA,
    "roster_csv": LINE_SCHEMA,
    "student_lines": LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; column pruning and filters push
    down into the Parquet scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of what lands in ``data_dir``.

    ``<name>.parquet`` and ``<name>-<part>.parquet`` are read, and new files matching these
    names become new micro-batches.  Where ``<name>.parquet`` is a folder of part files, it is
    streamed as a table of its own, so new part files and partition columns count.
    """
    root = data_dir.rstrip("/")
    if not fs.matches(spark, root or "/"):
        raise FileNotFoundError(data_dir)  # a pattern without any file would give an empty stream

    def files(path: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path).select(SCHEMAS[name].names)

    table = table_path(data_dir, name)
    if fs.is_folder(spark, table):
        return files(table).unionByName(files(f"{root}/{name}-*.parquet"))
    return files(f"{root}/{{{name}.parquet,{name}-*.parquet}}")
