"""Token counts of a corpus, without keeping the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import load, parts
from tidemark.llm.common import read_table

BATCH_BYTES = 4 << 20


def by_bytes(texts: pa.Array, most: int) -> Iterator[pa.Array]:
    """``texts`` in slices of at most ``most`` bytes, or a single longer text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield texts.slice(start, end - start)
        start = end


def balanced(texts: pa.Array, most: int) -> Iterator[tuple[list[int], list[str]]]:
    """All ``texts`` in batches of at most ``most`` bytes, or a single longer piece: the pieces, cut where no
    token can span the cut, and the row of each."""
    rows, pieces, size = [], [], 0
    for row, text in enumerate(texts):
        for piece in parts(text.as_py()):
            length = len(piece.encode())
            if pieces and size + length > most:
                yield rows, pieces
                rows, pieces, size = [], [], 0
            rows.append(row)
            pieces.append(piece)
            size += length
    if pieces:
        yield rows, pieces


def count_tokens(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens) for every row.

    The encoder gets batches of about equal size in bytes, with long texts in pieces, and
    only the lengths leave the task.
    A null text counts as empty, with no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load(tokenizer)
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            for row, pieces in balanced(batch.column(2), batch_bytes):
                np.add.at(counts, row, encoding.lengths(pieces))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text)
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a window of 1,024."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json")
