"""Small file-system helpers over the cluster's Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether there is anything at ``pattern``, a path that may hold wildcards."""
    fs, p = _fs(spark, pattern)
    return bool(fs.globStatus(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def create_marker(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty file; False if it already exists."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p.getParent())
    return bool(fs.createNewFile(p))


def delete_tree(spark: SparkSession, path: str) -> bool:
    """Delete a folder; callers pass only folders they created in this run."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))
