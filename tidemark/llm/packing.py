"""Packing tokenised documents into training windows of several lengths.

Documents are packed in groups of a few million tokens, inside the task that
tokenises them, so neither texts nor ids are moved and memory is bounded:

* stretches of a document that fill the longest window are windows of their own;
* the rest of each document is routed to the tier with the shortest window that
  holds it, and each tier is packed, longest windows first;
* the gap that a document leaves in its window is filled with the longest
  documents that fit, which come from shorter tiers; where none fits, a longer one is
  cut and its remainder routed anew.  So every window is exactly full but the last
  of a group;
* the windows of a tier are dealt to steps of equal token counts, by attention
  cost, so that steps take about equally long.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import load
from tidemark.llm.common import read_table

TIERS = (512, 1024, 2048)
GROUP_TOKENS = 4_000_000
STEP_WINDOWS = 16
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "context long, step_id long")


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows as ``(tier, [(document, start, length), ...])`` for documents of the
    given token counts; every token is in exactly one piece."""
    longest, windows = tiers[-1], []
    rest: dict[int, list[tuple[int, int]]] = defaultdict(list)  # length: pieces still to place
    present = 0  # bit n is set while rest[n] has pieces

    def put(doc: int, start: int, length: int) -> None:
        nonlocal present
        if length:
            rest[length].append((doc, start))
            present |= 1 << length

    def take(length: int) -> tuple[int, int]:
        nonlocal present
        piece = rest[length].pop()
        if not rest[length]:
            present ^= 1 << length
        return piece

    for doc, n in enumerate(lengths):
        whole = n - n % longest
        windows += [(longest, [(doc, s, longest)]) for s in range(0, whole, longest)]
        put(doc, whole, n - whole)
    while present:
        length = present.bit_length() - 1
        tier = next(t for t in tiers if t >= length)
        pieces, gap = [(*take(length), length)], tier - length
        while gap and present:
            if fitting := present & ((2 << gap) - 1):
                length = fitting.bit_length() - 1
                pieces.append((*take(length), length))
            else:
                length = (present & -present).bit_length() - 1
                doc, start = take(length)
                pieces.append((doc, start, gap))
                put(doc, start + gap, length - gap)
                length = gap
            gap -= length
        windows.append((tier if not gap else longest, pieces))
    return windows


def steps(windows: list[tuple[int, list[tuple[int, int, int]]]], tokens: int) -> list[int]:
    """The step of each window: windows of one tier, ``tokens`` tokens a step, dealt
    back and forth by falling attention cost."""
    out, first = [0] * len(windows), 0
    for tier in sorted({t for t, _ in windows}):
        own = [i for i, (t, _) in enumerate(windows) if t == tier]
        own.sort(key=lambda i: -sum(n * n for _, _, n in windows[i][1]))
        count = -(-len(own) * tier // tokens)
        for k, i in enumerate(own):
            turn, at = divmod(k, count)
            out[i] = first + (count - 1 - at if turn % 2 else at)
        first += count
    return out


def pack_documents(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1,
                   tiers: tuple[int, ...] = TIERS, group_tokens: int = GROUP_TOKENS,
                   step_windows: int = STEP_WINDOWS) -> DataFrame:
    """One row per piece: which tokens of which document lie where in which window.

    ``doc_id``, ``start``, ``length`` and ``doc_tokens`` say what is in the piece (every
    document ends with ``end_id``), ``ids_crc32`` checks its ids, ``sequence_id`` and
    ``offset`` place it, ``context`` is the window's length and ``step_id`` the training
    step.  A null text counts as empty and gives the end id alone; rows without an id,
    or with the same id, are packed like any others.
    """

    def packed(ids: list, tokens: list[np.ndarray], base: int, step_base: int) -> tuple[pa.RecordBatch, int, int]:
        windows = pack([len(t) for t in tokens], tiers)
        step_of = steps(windows, step_windows * tiers[-1])
        rows = []
        for k, (context, pieces) in enumerate(windows):
            offset = 0
            for doc, start, length in pieces:
                crc = zlib.crc32(tokens[doc][start:start + length])
                rows.append((ids[doc], start, length, crc, len(tokens[doc]), base + k, offset, context, step_base + step_of[k]))
                offset += length
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
        names = [f.split()[0] for f in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays(columns, names), base + len(windows), step_base + max(step_of) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoding = load(tokenizer)
        base = step = TaskContext.get().partitionId() << 33
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                tokens.append(np.append(encoding.encode(text.as_py()), np.uint32(end_id)).astype("<u4"))
                held += len(tokens[-1])
                if held >= group_tokens:
                    out, base, step = packed(ids, tokens, base, step)
                    yield out
                    ids, tokens, held = [], [], 0
        if ids:
            yield packed(ids, tokens, base, step)[0]

    rows = df.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")))
    return rows.mapInArrow(run, PIECES)


def packed_windows(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 512, 1,024 and 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json")
