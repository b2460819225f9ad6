"""User writers that are opened, fed and closed once per partition.

The same writer object serves a batch ``foreachPartition`` and a stream's
``writeStream.foreach``: ``open(partition_id, epoch_id) -> bool``,
``process(row)`` and ``close(error)``.  ``close`` runs also when the task
fails, so the writer can discard partial output.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame

from tidemark.sinks.remote import open_folder


class PartitionWriter:
    """Base class for user writers."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row) -> None:
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        pass


def write_partitions(df: DataFrame, make_writer) -> None:
    """Run a fresh writer from ``make_writer()`` on every partition of ``df``."""

    def run(rows):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        writer = make_writer()
        error = None
        try:
            if writer.open(ctx.partitionId(), 0):
                for row in rows:
                    writer.process(row)
        except BaseException as exc:
            error = exc
            raise
        finally:
            writer.close(error)

    df.foreachPartition(run)


class JsonLinesWriter(PartitionWriter):
    """Writes a partition's rows as JSON lines to ``<folder>/part-<epoch>-<partition>.json``.

    Rows go to a hidden in-progress file that is renamed into place only when
    the partition completes; a failed attempt leaves no visible file and a
    retried one replaces its own earlier attempt.  ``folder`` is a path or address on
    a file system that all executors share (``file:``, ``hdfs:``, ``s3a:``, ``gs:``).
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._fh = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._fs, root = open_folder(self.folder)
        self._fs.create_dir(root, recursive=True)
        name = f"part-{epoch_id:06d}-{partition_id:06d}.json"
        self._final = f"{root}/{name}"
        self._tmp = f"{root}/.{name}.{uuid.uuid4().hex}.inprogress"
        self._fh = self._fs.open_output_stream(self._tmp)
        return True

    def process(self, row) -> None:
        self._fh.write(json.dumps(row.asDict(), ensure_ascii=False).encode() + b"\n")

    def close(self, error: BaseException | None) -> None:
        if self._fh is None:
            return
        self._fh.close()
        if error is None:
            self._fs.move(self._tmp, self._final)
        else:
            self._fs.delete_file(self._tmp)


from tidemark._ship import by_value

by_value(__name__)
