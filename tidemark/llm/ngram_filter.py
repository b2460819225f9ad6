"""Language-model scores from a log-frequency Bloom filter.

The model predicts a word from the word before it.  Counts of word pairs are kept in a Bloom
filter: a count is rounded down to one of a few levels, and the pair is put in once for each
level up to its own.  A worker reads a count by asking for level 1, 2, ... until the
answer is no.  So a pair costs a few bits, and the filter fits on every worker.

A pair's probability is ``(c(previous, word) + weight * p(word)) / (c(previous) + weight)``.
Its logarithm is a sum of a part that needs ``word`` and a part that needs only
``previous``.  So the counts can be cut by word into models of bounded size, which are
broadcast one after the other, each adding the part of its own words to a document's score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, stored

END = b"\n"  # no word holds a line feed
BLANK = re.compile(rb"[ \t-\r]")
COUNT_BYTES = 6 << 20
SCORE_BYTES = 2 << 20
BITS_PER_ENTRY = 9
PROBES = 4
LEVEL_RATIO = 1.4
SEGMENTS = 256
MODEL_BYTES = 128 << 20
WEIGHT = 200.0
ADDED = 0.1


def levels(ratio: float = LEVEL_RATIO) -> np.ndarray:
    """The counts that the filter can tell apart: 1, 2, 3, ... and later each ``ratio`` times the one before."""
    found = [1]
    while found[-1] < 1 << 62:
        found.append(max(found[-1] + 1, int(found[-1] * ratio)))
    return np.array(found, np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers scrambled, so that each bit depends on all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + words)


def _cells(keys: np.ndarray, level: int | np.ndarray, cells: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of 64 bits that holds an entry, and the entry's bits in it."""
    h = mix(keys + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    bits = np.zeros(len(keys), np.uint64)
    for i in range(PROBES):
        bits |= np.uint64(1) << (h >> np.uint64(6 * i) & np.uint64(63))
    return ((h >> np.uint64(32)) * np.asarray(cells, np.uint64) >> np.uint64(32)).astype(np.int64), bits


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter of unsigned 64-bit cells that holds the ``counts`` of different ``keys``."""
    of = np.searchsorted(levels(), counts, side="right")
    cells = np.zeros(max(1, -(-int(of.sum()) * BITS_PER_ENTRY // 64)), np.uint64)
    for level in range(1, int(of.max(initial=0)) + 1):
        np.bitwise_or.at(cells, *_cells(keys[of >= level], level, len(cells)))
    return cells


class Model(NamedTuple):
    """Counts of some words and of some pairs that end in them."""
    words: np.ndarray  # hashes, ascending
    word_counts: np.ndarray
    cells: np.ndarray  # the filters of all segments, one after the other
    starts: np.ndarray  # by segment: its first cell, or -1 if another model has it
    sizes: np.ndarray
    ranges: int
    tokens: int  # in the whole training text, as are the kinds
    kinds: int

    def known_words(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each word, 0 if this model does not have it."""
        at = np.searchsorted(self.words, hashes)
        at[at == len(self.words)] = 0
        return np.where(self.words[at] == hashes, self.word_counts[at], 0) if len(self.words) else at

    def pair_counts(self, keys: np.ndarray, segments: np.ndarray) -> np.ndarray:
        """The rounded count of each pair, 0 if it never occurs."""
        known, found = np.r_[0, levels()], np.zeros(len(keys), np.int64)
        left, level = np.arange(len(keys)), 0
        while len(left):
            level += 1
            at = segments[left]
            cell, bits = _cells(keys[left], level, self.sizes[at])
            left = left[self.cells[self.starts[at] + cell] & bits == bits]
            found[left] = level
        return known[found]


class Piece(NamedTuple):
    """A text, or a part of a long one, with the word before it."""
    row: int
    before: bytes
    text: bytes
    last: bool


def pieces(texts: pa.Array, most: int) -> Iterator[list[Piece]]:
    """The texts in lists of about ``most`` bytes, long ones cut between words."""
    found: list[Piece] = []
    size = 0
    for row, value in enumerate(texts):
        text, start, before = value.as_py().encode().lower(), 0, END
        while True:
            cut = BLANK.search(text, start + most) if len(text) - start > most else None
            part = text[start:cut.start()] if cut else text[start:]
            found.append(Piece(row, before, part, not cut))
            size += len(part)
            if size >= most:
                yield found
                found, size = [], 0
            if not cut:
                break
            start = cut.start()
            before = part.rsplit(None, 1)[-1] if part.strip() else before
    if found:
        yield found


def split(found: list[Piece]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the number of its row, the hash of the word before it and of its own word.
    A text ends in a token of its own, and starts as if after one."""
    import xxhash

    words, sizes = [], []
    for p in found:
        start = len(words)
        words.append(p.before)
        words += p.text.split()
        if p.last:
            words.append(END)
        sizes.append(len(words) - start)
    hashes, sizes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), np.array(sizes)
    ends = np.cumsum(sizes)
    return np.repeat(np.array([p.row for p in found]), sizes - 1), np.delete(hashes, ends - 1), np.delete(hashes, ends - sizes)


def segment_of(words: np.ndarray, keys: np.ndarray, ranges: int) -> np.ndarray:
    """Segments are cut by word into ranges, then by pair, so that no word fills one alone."""
    part = (words >> np.uint64(40)) % np.uint64(ranges)
    return (part * np.uint64(SEGMENTS) + (keys >> np.uint64(20)) % np.uint64(SEGMENTS)).astype(np.int64)


class Counts:
    """Counts of a training corpus, in segments that are put together to models."""

    def __init__(self, parts: DataFrame, ranges: int, model_bytes: int):
        self.parts, self.ranges = parts, ranges
        sizes = parts.select("segment", F.octet_length("words"), F.octet_length("cells"), "tokens").orderBy("segment").collect()
        self.tokens, self.kinds = sum(r[3] for r in sizes), sum(r[1] for r in sizes) // 8
        words = defaultdict(int)  # by range, with their counts
        for segment, size, *_ in sizes:
            words[segment // SEGMENTS] += 2 * size
        self.bounds, size, last = [0], 0, None  # each model has the segments from one bound to the next
        for segment, _, cells, _ in sizes:
            part = segment // SEGMENTS
            size += cells + (words[part] if part != last else 0)
            if size > model_bytes and last is not None:
                self.bounds.append(segment)
                size = cells + words[part]
            last = part
        self.bounds.append(ranges * SEGMENTS)

    def models(self) -> Iterator[Model]:
        """Models that share out all pairs, each with every word of the ranges that it touches."""
        for first, end in zip(self.bounds, self.bounds[1:]):
            own = (F.col("segment") >= first) & (F.col("segment") < end)
            of_range = F.col("segment").between(first // SEGMENTS * SEGMENTS, -(-end // SEGMENTS) * SEGMENTS - 1)
            size = self.parts.where(of_range).agg(F.sum(F.octet_length("words")), F.sum(F.when(own, F.octet_length("cells")))).first()
            words = np.empty((size[0] or 0) // 8, np.uint64)
            n = np.empty(len(words), np.uint32 if self.tokens < 1 << 32 else np.int64)
            cells = np.zeros((size[1] or 0) // 8 + 1, np.uint64)
            starts, sizes = np.full(self.ranges * SEGMENTS, -1), np.ones(self.ranges * SEGMENTS, np.int64)
            starts[first:end] = len(cells) - 1  # segments without any pair share an empty cell at the end
            at = cell = 0
            # a few segments at a time: the driver holds the model once
            for r in self.parts.where(of_range).select("segment", "words", "n", F.when(own, F.col("cells"))).toLocalIterator():
                part = np.frombuffer(r[1], np.uint64)
                words[at:at + len(part)], n[at:at + len(part)] = part, np.frombuffer(r[2], np.int64)
                at += len(part)
                if r[3] is not None:
                    part = np.frombuffer(r[3], np.uint64)
                    cells[cell:cell + len(part)] = part
                    starts[r[0]], sizes[r[0]] = cell, len(part)
                    cell += len(part)
            order = np.argsort(words)
            yield Model(words[order], n[order], cells, starts, sizes, self.ranges, self.tokens, self.kinds)


def count_texts(df: DataFrame, text_col: str = "text", model_bytes: int = MODEL_BYTES) -> Counts:
    """The counts of all words and pairs in ``df``.

    Words are runs of characters other than ASCII white space, with A-Z in lower case, and one end for each text;
    a null text is empty and has only the end.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = df.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    ranges = 1 + size // (4 * model_bytes)  # a model takes about a quarter of its text at most

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words and pairs with their counts, a few MB of text at a time, a row for each segment."""
        for batch in batches:
            for found in pieces(batch.column(0), COUNT_BYTES):
                _, before, words = split(found)
                for kind, keys in ("word", words), ("pair", pair_keys(before, words)):
                    keys, first, n = np.unique(keys, return_index=True, return_counts=True)
                    segments = segment_of(words[first], keys, ranges)
                    order = np.argsort(segments, kind="stable")
                    own, starts = np.unique(segments[order], return_index=True)
                    cuts = [*starts, len(order)]
                    keys, n = keys[order], n[order].astype("<u4")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own), pa.array([kind] * len(own)), pa.array([keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]),
                         pa.array([n[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])], ["segment", "kind", "keys", "n"])

    def total(rows: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray]:
        own = rows.filter(pc.equal(rows["kind"], kind))
        keys, at = np.unique(np.frombuffer(b"".join(own["keys"].to_pylist()), "<u8"), return_inverse=True)
        n = np.frombuffer(b"".join(own["n"].to_pylist()), "<u4")
        return keys, np.bincount(at, n, len(keys)).astype("<i8")

    def build(rows: pa.Table) -> pa.Table:
        words, n = total(rows, "word")
        return pa.table({"segment": rows["segment"][:1], "words": [words.tobytes()], "n": [n.tobytes()],
                         "cells": [build_filter(*total(rows, "pair")).tobytes()], "tokens": [int(n.sum())]})

    parts = (df.select(text).mapInArrow(gather, "segment long, kind string, keys binary, n binary").groupBy("segment")
             .applyInArrow(lambda rows: build(rows), "segment long, words binary, n binary, cells binary, tokens long"))
    return Counts(stored(parts, "ngrams"), int(ranges), model_bytes)


SCORED = "doc_id long, text_hash long, n_tokens long, n_known long, base_score double, score double"


def score_texts(df: DataFrame, counts: Counts, id_col: str = "doc_id", text_col: str = "text", weight: float = WEIGHT) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known`` (tokens that the training text has), ``base_score`` and
    ``score`` of every row: the decimal logarithm of its probability by words alone and
    by the model.

    ``base_score`` adds ``ADDED`` to each word's count; ``weight`` says how many tokens such
    a probability counts for in the model.  A null text is empty; its one token is its end.
    """

    def run_with(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model: Model = shared.value
            for batch in batches:
                sums = np.zeros((4, batch.num_rows))
                for found in pieces(batch.column(2), SCORE_BYTES):
                    rows, before, words = split(found)
                    keys = pair_keys(before, words)
                    segments = segment_of(words, keys, model.ranges)
                    own = model.starts[segments] >= 0
                    words, tokens = np.unique(words[own], return_inverse=True)
                    rows, n = rows[own], model.known_words(words)
                    p = (n + ADDED) / (model.tokens + ADDED * (model.kinds + 1))
                    both = model.pair_counts(keys[own], segments[own]) + weight * p[tokens]
                    values = np.ones(len(tokens)), (n > 0)[tokens], np.log10(p)[tokens], np.log10(both) - np.log10(n + weight)[tokens]
                    sums += [np.bincount(rows, v, batch.num_rows) for v in values]
                columns = [pa.array(c.astype(np.int64) if i < 2 else c) for i, c in enumerate(sums)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], [f.split()[0] for f in SCORED.split(", ")])

        return run

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    context = df.sparkSession.sparkContext
    scored = [rows.mapInArrow(run_with(context.broadcast(model)), SCORED) for model in counts.models()]
    if len(scored) == 1:
        return scored[0].drop("text_hash")
    # rows equal in id and text have equal scores: they are added up together and told apart again
    sums = ["n_tokens", "n_known", "base_score", "score"]
    added = (reduce(DataFrame.union, scored).groupBy("doc_id", "text_hash")
             .agg(*[F.sum(c).alias(c) for c in sums], F.expr(f"count(*) div {len(scored)}").alias("rows")))
    return added.select("doc_id", *[(F.col(c) / F.col("rows")).cast(t).alias(c) for c, t in zip(sums, ("long", "long", "double", "double"))],
                        F.explode(F.expr("sequence(1L, rows)")).alias("copy")).drop("copy")


def likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a model that nine tenths of the documents train; the rest are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    counts = count_texts(docs.where(~held_out))
    return score_texts(docs, counts).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                            F.lit(counts.tokens).cast("long").alias("train_tokens"), "base_score", "score")
