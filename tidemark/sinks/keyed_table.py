"""A keyed table on the shared file system, maintained by upserts.

Every upsert writes a complete new snapshot (existing rows merged with the
updates: update if the key is present, else insert) into a fresh folder, then
publishes it with a small commit marker naming that folder and the version.
Readers take the highest committed version, so a failed or repeated write is
never half-visible, and replaying version ``v`` after a restart is a no-op once
it has committed.  Optionally, snapshots written by the same table object are
retired once enough newer versions exist; earlier runs' files are never touched.

The merge is one shuffle by key over the current table plus the updates; the
table holds one row per key, so its size follows the number of keys, not the
number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks import fs
from tidemark.sinks.commits import CommitLog, unique_folder


class KeyedTable:
    """One row per key; ``order`` columns, when given, decide which of two rows
    for a key is newer (larger wins), so updates may arrive in any order."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str],
                 order: list[str] | None = None, keep_versions: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order) if order else None
        # With ``keep_versions``, snapshots this object wrote itself are removed
        # once that many newer versions exist; nothing written before is touched.
        self.keep_versions = keep_versions
        self._written: dict[int, str] = {}

    # -- versions -------------------------------------------------------------
    def _commits(self) -> dict[int, str]:
        return CommitLog(self.spark, f"{self.path}/_commits").committed()

    def versions(self) -> list[int]:
        return sorted(self._commits())

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The committed snapshot of ``version`` (default: the latest), or None."""
        commits = self._commits()
        if not commits:
            return None
        if version is None:
            version = max(commits)
        return self.spark.read.parquet(f"{self.path}/{commits[version]}")

    # -- writes ---------------------------------------------------------------
    def _winner(self, rows: DataFrame, rank: list) -> DataFrame:
        cols = [c for c in rows.columns if not c.startswith("_tm_")]
        best = F.max_by(F.struct(*[F.col(c) for c in cols if c not in self.keys]), F.struct(*rank))
        return (rows.groupBy(*self.keys).agg(best.alias("_tm_row"))
                .select(*self.keys, "_tm_row.*").select(*cols))

    def upsert(self, updates: DataFrame, version: int | None = None, tag: str = "", one_per_key: bool = False) -> bool:
        """Merge ``updates`` into the table as ``version``, by default the next one.

        With ``one_per_key`` the caller states that ``updates`` hold each key once, so
        that the first ones are written as they are, without a shuffle.

        Returns False (and writes nothing) when ``version``, or the micro-batch named
        ``tag``, is already committed, which makes a replayed batch harmless.
        """
        log = CommitLog(self.spark, f"{self.path}/_commits")
        commits = log.committed()
        if version in commits or tag and log.has_batch(tag):
            return False
        if version is None:
            version = log.next_version()
        earlier = [v for v in commits if v < version]
        if one_per_key and not earlier:
            snapshot = updates
        else:
            rank_cols = [F.col(c) for c in self.order] if self.order else []
            merged = updates.withColumn("_tm_src", F.lit(1))
            if earlier:
                base = self.spark.read.parquet(f"{self.path}/{commits[max(earlier)]}")
                merged = base.select(*updates.columns).withColumn("_tm_src", F.lit(0)).unionByName(merged)
            rank = [*rank_cols, F.col("_tm_src")] if self.order else [F.col("_tm_src"), *rank_cols]
            snapshot = self._winner(merged, rank)
        folder = unique_folder("snapshot", version, tag)
        snapshot.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        log.commit(version, folder)
        self._written[version] = folder
        self._retire(version)
        return True

    def _retire(self, newest: int) -> None:
        if not self.keep_versions:
            return
        for v in sorted(self._written):
            if v <= newest - self.keep_versions:
                fs.delete_tree(self.spark, f"{self.path}/{self._written.pop(v)}")
