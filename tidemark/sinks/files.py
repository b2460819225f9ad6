"""File exports that replace earlier output for readers.

An export writes a new folder below the output location and then commits it
(``tidemark.sinks.commits``); ``read_current`` follows the latest commit.  So a
rerun replaces what readers see without deleting the earlier run's files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import double_text
from tidemark.sinks.commits import CommitLog, unique_folder


def commit_run(spark: SparkSession, output: str, write: Callable[[str], None]) -> str:
    """Call ``write(folder)`` with a new folder below ``output`` and commit it as the
    current output; returns the folder path."""
    log = CommitLog(spark, f"{output.rstrip('/')}/_commits")
    version = log.next_version()
    folder = unique_folder("run", version)
    write(f"{output.rstrip('/')}/{folder}")
    log.commit(version, folder)
    return f"{output.rstrip('/')}/{folder}"


def publish(df: DataFrame, output: str, write: Callable[[DataFrameWriter, str], None]) -> str:
    """Write ``df`` with ``write(writer, folder)`` as the current output; returns the folder."""
    return commit_run(df.sparkSession, output, lambda folder: write(df.write.mode("errorifexists"), folder))


def current_folder(spark: SparkSession, output: str) -> str | None:
    done = CommitLog(spark, f"{output.rstrip('/')}/_commits").committed()
    return f"{output.rstrip('/')}/{done[max(done)]}" if done else None


def write_text(df: DataFrame, column: str | Column, output: str) -> str:
    """Export one text line per row."""
    col = F.col(column) if isinstance(column, str) else column
    return publish(df.select(col.alias("value")), output, lambda w, p: w.text(p))


def write_csv(df: DataFrame, output: str) -> str:
    """Export CSV without header or quoting; fields are written exactly as
    stored (no trimming) and a null is an empty field."""
    opts = {"header": "false", "quote": "\u0000", "escapeQuotes": "false",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "nullValue": "", "emptyValue": ""}
    return publish(df, output, lambda w, p: w.options(**opts).csv(p))


def write_split(df: DataFrame, flag: str, output: str) -> str:
    """Write the rows of ``df`` to two outputs in one pass, by the boolean column ``flag``, and commit both
    together.  ``read_split`` reads them."""
    return publish(df, output, lambda w, p: w.partitionBy(flag).parquet(p))


def read_split(spark: SparkSession, output: str, schema: str, flag: str, value: bool | None = None) -> DataFrame:
    """The rows that ``write_split`` wrote where ``flag`` is ``value``, or those of both outputs.  Only the files asked
    for are read."""
    rows = spark.read.schema(f"{schema}, {flag} boolean").parquet(current_folder(spark, output))
    return rows if value is None else rows.where(F.col(flag) == value).drop(flag)


def write_routed(df: DataFrame, flag: str, main_output: str, side_output: str) -> tuple[str, str]:
    """Write every row to the main output and the rows with ``flag`` true to a
    side output, from one computation of ``df`` (persisted between the two
    writes, recomputed from its source if an executor is lost)."""
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        main = publish(cached, main_output, lambda w, p: w.parquet(p))
        side = publish(cached.where(F.col(flag)), side_output, lambda w, p: w.parquet(p))
    finally:
        cached.unpersist()
    return main, side


def record_text(sensor_id: str = "sensor_id", ts_ms: str = "ts_ms",
                temperature: str = "temperature") -> Column:
    """A reading in record form: ``(sensor_id,ts_ms,temperature)``; a null
    temperature is written ``null``."""
    return F.concat(F.lit("("), F.col(sensor_id), F.lit(","), F.col(ts_ms).cast("string"), F.lit(","),
                    F.coalesce(double_text(temperature), F.lit("null")), F.lit(")"))


def pair_back(written: DataFrame, source: DataFrame, key: str, text: str) -> DataFrame:
    """Attach ``key`` from ``source`` to lines read back from an export.

    Equal lines are interchangeable, so within each distinct text the read-back
    copies are matched to the source rows one to one.  A line that the export
    lost or added shows up with a null on one side.
    """
    w_src = Window.partitionBy(text).orderBy(key)
    w_out = Window.partitionBy(text).orderBy(text)
    src = source.select(key, text, F.row_number().over(w_src).alias("_tm_i"))
    out = written.select(text, F.row_number().over(w_out).alias("_tm_i"))
    return out.join(src, on=[text, "_tm_i"], how="full").select(key, text)
