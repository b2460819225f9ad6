"""How the tokens of two tokenizers line up, over a whole corpus.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same byte, a
group closes, and the two tokens ending there are linked.

Texts are aligned in byte ranges, so that very long documents are spread over tasks.  A
range gives a ``Fragment``: the tokens up to its first common end (an open head, whose group
may have begun earlier), the closed groups, and the tokens after its last common end (an
open tail).  Fragments next to each other combine into one, in any order of combining, so
a document's fragments are reduced as a tree.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe
from tidemark.llm.common import once_per_process, read_table, stored
from tidemark.llm.token_counts import by_bytes

BATCH_BYTES = 4 << 20
PART_CHARS = 1 << 16
FAN_IN = 16
BLANK = "▁"  # stands for a space in pieces


class Fragment(NamedTuple):
    """The alignment of one byte range.  Ids are packed as unsigned 32-bit integers."""
    exact: bool = True  # both tokenizers give back the bytes of the text
    n_a: int = 0
    n_b: int = 0
    closes: bool = False  # whether any common end lies in the range; if not, all is head
    head_a: bytes = b""
    head_b: bytes = b""
    groups: bytes = b""  # closed groups as text, each ended by a semicolon
    links: bytes = b""  # linked pairs, one number each
    tail_a: bytes = b""
    tail_b: bytes = b""


FRAGMENT = ("exact boolean, n_a long, n_b long, closes boolean, head_a binary, head_b binary, groups binary, "
            "links binary, tail_a binary, tail_b binary")


class Pair:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece

        self.a = byte_bpe.load(byte_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        size = self.b.get_piece_size()
        self.bytes_a = self.a.token_bytes()
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace(BLANK, " ").encode() for i in range(size)]
        self.sizes_a, self.sizes_b = (np.array([*map(len, t)], np.int64) for t in (self.bytes_a, self.bytes_b))
        self.size_b = size
        if len(self.bytes_a) * size > 1 << 32:
            raise ValueError("the two vocabularies are too large for pairs of 32 bits")
        # by 3 x id + mark: the id as text, followed by the mark
        self.spelled = [f"{i}{mark}".encode() for i in range(max(len(self.bytes_a), size)) for mark in ",|;"]

    def groups(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[bytes, bytes]:
        """Text and links of closed groups, which end after so many tokens of each."""
        codes = np.empty(len(a) + len(b), np.int64)
        marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        marks_a[ends_a - 1], marks_b[ends_b - 1] = 1, 2
        codes[np.arange(len(a)) + np.repeat(np.r_[0, ends_b[:-1]], np.diff(ends_a, prepend=0))] = a.astype(np.int64) * 3 + marks_a
        codes[np.arange(len(b)) + np.repeat(ends_a, np.diff(ends_b, prepend=0))] = b.astype(np.int64) * 3 + marks_b
        links = a[ends_a - 1].astype(np.uint32) * np.uint32(self.size_b) + b[ends_b - 1].astype(np.uint32)
        return b"".join(map(self.spelled.__getitem__, codes.tolist())), links.astype("<u4").tobytes()

    def fragment(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> Fragment:
        """Tokens that end within one byte range, with their last bytes' offsets in it."""
        at = np.zeros(max(ends_a[-1:].sum(), ends_b[-1:].sum()) + 1, np.int8)
        at[ends_a] += 1
        at[ends_b] += 1
        both_a, both_b = np.flatnonzero(at[ends_a] == 2) + 1, np.flatnonzero(at[ends_b] == 2) + 1
        a, b = a.astype("<u4"), b.astype("<u4")
        if not len(both_a):
            return Fragment(True, len(a), len(b), False, a.tobytes(), b.tobytes())
        (i, j), (k, m) = (both_a[0], both_a[-1]), (both_b[0], both_b[-1])
        closed = self.groups(a[i:j], b[k:m], both_a[1:] - i, both_b[1:] - k) if len(both_a) > 1 else (b"", b"")
        return Fragment(True, len(a), len(b), True, a[:i].tobytes(), b[:k].tobytes(), *closed, a[j:].tobytes(), b[m:].tobytes())

    def align(self, texts: list[str]) -> Iterator[Fragment]:
        """The fragment of each text, a space before it included.  A text must end where
        both tokenizers end a token in the document, as ``byte_bpe.parts`` cuts it."""
        for text, pieces in zip(texts, self.b.encode(texts, num_threads=1)):
            raw = f" {text}".encode()
            a, b = self.a.encode(f" {text}", special=False).astype(np.int64), np.array(pieces, np.int64)
            if (b"".join(map(self.bytes_a.__getitem__, a.tolist())) != raw
                    or b"".join(map(self.bytes_b.__getitem__, pieces)) != raw):
                yield Fragment(exact=False)
            else:
                yield self.fragment(a, b, np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b]))

    def combine(self, x: Fragment, y: Fragment) -> Fragment:
        """The fragment of two byte ranges, ``x`` directly before ``y``."""
        exact, n_a, n_b = x.exact and y.exact, x.n_a + y.n_a, x.n_b + y.n_b
        if not x.closes:
            return Fragment(exact, n_a, n_b, y.closes, x.head_a + y.head_a, x.head_b + y.head_b, *y[6:])
        open_a, open_b = x.tail_a + y.head_a, x.tail_b + y.head_b
        if not y.closes:
            return Fragment(exact, n_a, n_b, True, *x[4:8], open_a, open_b)
        groups, links = self.close(open_a, open_b)
        return Fragment(exact, n_a, n_b, True, x.head_a, x.head_b, x.groups + groups + y.groups,
                        x.links + links + y.links, y.tail_a, y.tail_b)

    def close(self, a: bytes, b: bytes) -> tuple[bytes, bytes]:
        """Text and link of one group with all these tokens."""
        a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
        return self.groups(a, b, np.array([len(a)]), np.array([len(b)]))

    def finish(self, whole: Fragment) -> tuple[int, int, int, str, bytes]:
        """Numbers of tokens and groups, digest of the groups and links of a document."""
        if not whole.exact or not whole.closes:
            return 0, 0, 0, "", b""
        groups, links = self.close(whole.head_a, whole.head_b)
        links += whole.links
        return (whole.n_a, whole.n_b, len(links) // 4,
                hashlib.sha256((groups + whole.groups)[:-1]).hexdigest(), links)


def load(paths: tuple[str, str]) -> Pair:
    return once_per_process(("alignment", *paths), lambda: Pair(*paths))


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"


def _table(rows: list[tuple], ids: list, names: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [f.split() for f in names.split(", ")]
    columns = [ids, *zip(*rows)] if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


def _long_documents(texts: DataFrame, paths: tuple[str, str], part_chars: int) -> DataFrame:
    """Documents cut into parts, which any task may align, and put together as a tree."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc, text in zip(*map(pa.Array.to_pylist, batch.columns)):
                found = [*byte_bpe.parts(text, part_chars)]
                # a later part starts with the space that encoding puts before every text
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(found)), pa.array([doc] * len(found), pa.int64()), pa.array(range(len(found)), pa.int64()),
                     pa.array([p[1:] if i else p for i, p in enumerate(found)])], ["row", "doc_id", "part", "text"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(3)):
                fragment = _table([*load(paths).align([text.as_py()])], [0], "row long, " + FRAGMENT)
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns[:3], *fragment.columns[1:]],
                                                 ["row", "doc_id", "part", *fragment.schema.names[1:]])

    def combine(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        first = group.slice(0, 1)
        whole = reduce(load(paths).combine, (Fragment(*(c.as_py() for c in row)) for row in zip(*group.columns[3:])))
        fragment = _table([whole], [0], "row long, " + FRAGMENT)
        return pa.Table.from_arrays([first.column(0), first.column(1), pa.array([first.column(2)[0].as_py() // FAN_IN]),
                                     *fragment.columns[1:]], group.schema.names)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                whole = Fragment(*(c[i].as_py() for c in batch.columns[3:]))
                yield _table([load(paths).finish(whole)], [batch.column(1)[i].as_py()], ALIGNED)

    # the row numbers are written down, since a task that runs again may give others
    parts = stored(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
                   .mapInArrow(cut, "row long, doc_id long, part long, text string"), "alignment-parts")
    count, most = parts.agg(F.count("*"), F.coalesce(F.max("part"), F.lit(0)) + 1).first()
    schema = "row long, doc_id long, part long, " + FRAGMENT
    found = parts.repartition(max(1, math.ceil(count / FAN_IN))).mapInArrow(align, schema)
    while most > 1:
        found = found.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(lambda group: combine(group), schema)
        most = math.ceil(most / FAN_IN)
    return found.mapInArrow(finish, ALIGNED)


def aligned_documents(df: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
                      part_chars: int = PART_CHARS) -> DataFrame:
    """``doc_id``, numbers of tokens and groups, ``groups_sha256`` and ``links`` of every row.

    ``links`` packs each pair of tokens that end together, in order, as the first id times
    the second vocabulary's size plus the second id.  Null and empty texts, and texts that
    one of the tokenizers does not give back byte by byte, have no tokens.  Texts of more than
    ``part_chars`` characters are aligned in parts.
    """
    paths = (byte_path, piece_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load(paths)
        for batch in batches:
            done = 0
            for texts in by_bytes(batch.column(1), BATCH_BYTES):
                ids = batch.column(0).slice(done, len(texts)).to_pylist()
                done += len(texts)
                texts = texts.to_pylist()
                yield _table([pair.finish(f) if t else (0, 0, 0, "", b"") for t, f in zip(texts, pair.align(texts))], ids, ALIGNED)

    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    long = F.char_length("text") > part_chars
    return (rows.where(~long).mapInArrow(run, ALIGNED)
            .union(_long_documents(rows.where(long), paths, part_chars)))


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link`` and ``n``, its number of occurrences.

    Of two tokens that end together, one ends with the other.  So a token can only be
    linked to its own endings and to tokens that it ends: there are fewer different links
    than bytes in the two vocabularies, however large the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for rows in by_bytes(batch.column(0), BATCH_BYTES):
                new, n = np.unique(np.frombuffer(b"".join(rows.to_pylist()), "<u4"), return_counts=True)
                keys, at = np.unique(np.r_[keys, new], return_inverse=True)
                counts = np.bincount(at, np.r_[counts, n], len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["link", "n"])

    return aligned.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """``aligned`` with ``n_best``, how many of a document's links are the most frequent of
    their second token in the corpus (ties included), and ``count_sum``, the occurrences in the
    corpus summed over its links."""
    table = link_counts(aligned).orderBy("link").toArrow()
    keys, counts = (table.column(c).to_numpy() for c in ("link", "n"))
    most = np.zeros(size_b, np.int64)
    np.maximum.at(most, keys % size_b, counts)
    known = aligned.sparkSession.sparkContext.broadcast((keys.astype(np.uint32), counts, counts == most[keys % size_b]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = known.value
        for batch in batches:
            at = [np.searchsorted(keys, np.frombuffer(row.as_py(), "<u4")) for row in batch.column(5)]
            more = [pa.array([int(found[i].sum()) for i in at], pa.int64()) for found in (best, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *more], [*batch.schema.names[:5], "n_best", "count_sum"])

    return aligned.mapInArrow(run, ALIGNED.replace("links binary", "n_best long, count_sum long"))


def aligned_vocabularies(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document under a byte-level and a piece tokenizer: its groups of tokens, and how
    usual its links are in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    aligned = stored(aligned_documents(read_table(spark, data_dir, "documents"), *paths), "alignment")
    return rate_links(aligned, load(paths).size_b).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
