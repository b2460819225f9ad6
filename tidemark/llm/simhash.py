"""SimHash near-duplicates, found by multi-index hashing.

A fingerprint has one bit per hash position: set if more than half of the
document's shingle hashes set it.  Two documents are linked if their fingerprints
differ in at most ``max_bits`` bits; linked documents form components.

To find links without comparing all pairs, a fingerprint is cut into
``max_bits // 2 + 1`` segments.  Two linked fingerprints differ in at most one bit
of some segment, so each fingerprint enumerates the Hamming ball of radius one
around each of its segments and looks the values up among the segments of all
others; candidates are then checked on all 64 bits.  Of two segments that
differ in one bit, the one with the bit set finds the other by clearing it, so
only half of each ball is enumerated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, stored
from tidemark.llm.components import connected_components

BITS = 64
SEED = 42
HASHES_AT_ONCE = 1 << 18


def simhash(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of one UTF-8 text as an unsigned 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case; a text of fewer words than ``shingle`` counts as one shingle, and one
    without words has fingerprint 0.
    """
    import xxhash

    words = text.lower().split()
    n = len(words)
    if not n:
        return 0
    joined, size, digest = b" ".join(words), min(shingle, n), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, n) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: n - size + 1]
    ends = ends[size - 1:]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), HASHES_AT_ONCE):
        part = slice(i, i + HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part].tolist(), ends[part].tolist())], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` (tells apart rows that share an id or have none)
    and ``fp``, the fingerprint as a signed 64-bit number, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            fps = np.fromiter((simhash(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(fps.view(np.int64))],
                                             ["doc_id", "text_hash", "fp"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fp long")


def links(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct 64-bit numbers in column ``fp`` that differ
    in 1 to ``max_bits`` bits; a pair may come more than once."""
    count = max_bits // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    width = max(b - a for a, b in zip(cuts, cuts[1:]))
    segments = F.array(*[
        F.struct(F.lit(i).alias("segment"),
                 F.shiftrightunsigned("fp", a).bitwiseAND(F.lit((1 << (b - a)) - 1 if b - a < BITS else -1)).alias("value"))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])
    table = fps.select("fp", F.inline(segments))
    # bit -1 keeps the value itself: the centre of the ball
    flips = F.explode(F.array(*[F.lit(b) for b in range(-1, width)]))
    mask = F.when(F.col("bit") < 0, F.lit(0).cast("long")).otherwise(F.expr("shiftleft(1L, bit)"))
    probes = (table.select("fp", "segment", "value", flips.alias("bit"))
              .where((F.col("bit") < 0) | (F.col("value").bitwiseAND(mask) != 0))
              .select(F.col("fp").alias("a"), "segment", F.col("value").bitwiseXOR(mask).alias("value"), "bit"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = (F.col("bit") >= 0) | (F.col("a") < F.col("b"))
    return (probes.join(table.withColumnRenamed("fp", "b"), ["segment", "value"]).where(near & once).select("a", "b"))


def near_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                max_bits: int = 3) -> DataFrame:
    """Every row's ``doc_id``, ``text_hash``, ``fp`` and ``first``, the smallest
    document of its component as a struct ``(no_id, doc_id, text_hash)``.

    Documents with equal fingerprints are one node of the graph, however many
    they are, so only different fingerprints are ever compared.  A null text counts
    as empty.  Rows without an id come after all others.
    """
    docs = stored(fingerprints(df, id_col, text_col, shingle), "simhash")
    this = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    nodes = stored(docs.groupBy("fp").agg(F.min(this).alias("first")), "simhash-nodes")
    roots = connected_components(links(nodes.select("fp"), max_bits))
    grouped = nodes.join(roots, nodes.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("first"))
    by_fp = grouped.select("fp", "root").join(firsts, "root").select("fp", "first")
    return docs.join(by_fp, "fp").select("doc_id", "text_hash", "fp", "first")


def without_near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                        max_bits: int = 3) -> DataFrame:
    """``df`` with one document of each component, the one with the smallest id.

    All columns are kept as they are.  Rows equal in both id and text count as
    one document: they stay or go together.
    """
    this = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    groups = near_groups(df, id_col, text_col, shingle, max_bits)
    stay = groups.where(this == F.col("first")).select(F.struct("doc_id", "text_hash").alias("stay")).distinct()
    own = F.struct(df[id_col].cast("long").alias("doc_id"), F.xxhash64(F.coalesce(df[text_col], F.lit(""))).alias("text_hash"))
    return df.join(stay, own == stay["stay"], "left_semi")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("first.doc_id").alias("component_id"))
