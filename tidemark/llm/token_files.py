"""Token-id files: frequency-ranked ids in a variable number of bytes.

Ids are replaced by their rank in the corpus, the most frequent first, so most
take one byte.  How many bytes each rank takes (1 to 4) stands in separate control
bytes, four ranks to a byte, which lets numpy decode a whole document by looking the
control bytes up in a table.

A file holds a range of documents in ascending order of their ids:

    magic, number of ids, the ids by rank (u4 each)
    then blocks: documents (u4), control bytes (u8), data bytes (u8),
                 document ids (i8 each), token counts (u4 each), control bytes, data bytes

All numbers are little-endian.  A document without an id has the smallest i8.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import load
from tidemark.llm.common import id_blocks, read_table, spread, stored
from tidemark.session import fresh_path
from tidemark.sinks.remote import open_folder

MAGIC = b"TIDEIDS1"
NO_ID = -(1 << 63)
FILE_ROWS = 20_000
BLOCK_ROWS = 1_000
_COUNTS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1  # bytes of the four ranks of a control byte
_BYTES = np.arange(4)


def to_bytes(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    ranks = ranks.astype("<u4")
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    data = ranks.view(np.uint8).reshape(-1, 4)[_BYTES <= extra[:, None]]
    four = np.append(extra, np.zeros(-len(extra) % 4, np.uint8)).reshape(-1, 4)
    return (four << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes(), data.tobytes()


def from_bytes(control: np.ndarray, data: np.ndarray, count: int) -> tuple[np.ndarray, int]:
    """The first ``count`` numbers, and how many data bytes they took."""
    taken = _COUNTS[control].ravel()[:count]
    out, used = np.zeros((count, 4), np.uint8), int(taken.sum())
    out[_BYTES < taken[:, None]] = data[:used]
    return out.view("<u4").ravel(), used


def tokenized(df: DataFrame, tokenizer: str, id_col: str, text_col: str, end_id: int, file_rows: int) -> DataFrame:
    """``file`` (ascending with the id), ``doc_id`` and ``ids`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load(tokenizer)
        kind = "<u2" if encoding.size <= 1 << 16 else "<u4"
        for batch in batches:
            for i in range(0, len(batch), BLOCK_ROWS):
                rows = batch.slice(i, BLOCK_ROWS)
                ids = [np.append(encoding.encode(t.as_py()), np.uint32(end_id)).astype(kind).tobytes() for t in rows.column(2)]
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(ids, pa.binary())], ["file", "doc_id", "ids"])

    rows = df.select(id_blocks(df, id_col, file_rows).alias("file"), F.col(id_col).cast("long").alias("doc_id"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "file long, doc_id long, ids binary")


def ids_by_frequency(tokens: DataFrame, kind: str, size: int) -> np.ndarray:
    """All ids below ``size``, the most frequent in ``tokens`` first.

    Every task counts its own tokens; the sums have one row per id at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                counts += np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=size)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    totals = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[totals["id"].to_numpy(np.int64)] = totals["n"].to_numpy(np.int64)
    return np.argsort(-counts, kind="stable").astype("<u4")


def write_token_files(df: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", file_rows: int = FILE_ROWS) -> DataFrame:
    """Tokenise ``df``, write it to files below ``folder`` and return their list:
    ``file`` (its place in the order), ``path``, ``tokens`` and ``start``, the tokens in
    all earlier files.

    Each document ends with ``end_id``; a null text counts as empty.  A task that
    is repeated writes files of new names, and only the listed ones count.  An empty
    table gives an empty list.
    """
    size = load(tokenizer).size
    kind = "<u2" if size <= 1 << 16 else "<u4"
    tokens = stored(tokenized(df, tokenizer, id_col, text_col, end_id, file_rows), "token-ids", compression="zstd")
    by_rank = ids_by_frequency(tokens, kind, size)
    rank_of = np.empty(size, np.uint32)
    rank_of[by_rank] = np.arange(size, dtype=np.uint32)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(ids.as_buffer(), kind) for ids in batch.column(2)]
            coded = [to_bytes(rank_of[ids]) for ids in rows]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(map(len, rows), pa.int64()), pa.array((c for c, _ in coded), pa.binary()),
                 pa.array((d for _, d in coded), pa.binary())], ["file", "doc_id", "n", "control", "data"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        out, current, path, total, done = None, None, "", 0, []
        for batch in batches:
            files = batch.column(0).to_numpy()
            cuts = np.unique(np.concatenate((np.arange(0, len(files), BLOCK_ROWS), np.flatnonzero(np.diff(files)) + 1, [len(files)])))
            for start, end in zip(cuts.tolist(), cuts[1:].tolist()):
                rows = batch.slice(start, end - start)
                if out is None or files[start] != current:
                    if out is not None:
                        out.close()
                        done.append((current, path, total))
                    current, total = int(files[start]), 0
                    path = f"{root}/{current:012d}-{uuid.uuid4().hex}.ids"
                    out = system.open_output_stream(path)
                    out.write(MAGIC + struct.pack("<I", size) + by_rank.tobytes())
                ids = rows.column(1).fill_null(NO_ID).to_numpy()
                counts = rows.column(2).to_numpy()
                control, data = (b"".join(rows.column(i).to_pylist()) for i in (3, 4))
                out.write(struct.pack("<IQQ", len(rows), len(control), len(data)) + ids.astype("<i8").tobytes()
                          + counts.astype("<u4").tobytes() + control + data)
                total += int(counts.sum())
        if out is not None:
            out.close()
            done.append((current, path, total))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else ([], [], []), (pa.int64(), pa.string(), pa.int64()))],
                                         ["file", "path", "tokens"])

    coded = tokens.mapInArrow(code, "file long, doc_id long, n long, control binary, data binary")
    ordered = coded.repartition("file").sortWithinPartitions("file", "doc_id", "n", "data")
    written = stored(ordered.mapInArrow(write, "file long, path string, tokens long"), "token-files")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_blocks(stream) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Document ids and token ids of each block of an open token file."""
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token-id file")
    size, = struct.unpack("<I", stream.read(4))
    by_rank = np.frombuffer(stream.read(4 * size), "<u4")
    while head := stream.read(20):
        docs, controls, length = struct.unpack("<IQQ", head)
        ids, counts = np.frombuffer(stream.read(8 * docs), "<i8"), np.frombuffer(stream.read(4 * docs), "<u4")
        control, data = np.frombuffer(stream.read(controls), np.uint8), np.frombuffer(stream.read(length), np.uint8)
        tokens = []
        for count in counts.tolist():
            ranks, used = from_bytes(control[:-(-count // 4)], data, count)
            tokens.append(by_rank[ranks])
            control, data = control[-(-count // 4):], data[used:]
        yield ids, tokens


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document in the listed files: ``doc_id``, ``start`` (tokens of all documents
    before it) and ``ids`` (little-endian 32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with system.open_input_stream(path) as stream:
                    for ids, tokens in read_blocks(stream):
                        ends = start + np.cumsum([len(t) for t in tokens])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids, mask=ids == NO_ID), pa.array(np.concatenate(([start], ends[:-1]))),
                             pa.array([t.tobytes() for t in tokens], pa.binary())], ["doc_id", "start", "ids"])
                        start = int(ends[-1])

    return spread(files.select("path", "start")).mapInArrow(run, "doc_id long, start long, ids binary")


def documents_in_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written to token-id files and read back from them."""
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    folder = fresh_path(spark, "token-id-files")
    files = write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer, end_id=2)
    return read_token_files(files, folder).select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
                                                  F.crc32("ids").alias("ids_crc32"))
