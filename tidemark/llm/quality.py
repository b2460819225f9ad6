"""Quality scores from attention over the passages of a document.

A document is a bag of passages of about a kilobyte.  Each passage is encoded from how
its characters follow each other and how much of it repeats; a gated attention
network, trained on labelled documents, weighs the passages, and the weighted
sum is scored.  Junk inside an otherwise clean text therefore counts as much as the
labels say it does, and no part of a long text is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, read_table
from tidemark.llm.token_counts import by_bytes

PASSAGE_BYTES = 1024
BATCH_BYTES = 2 << 20
TRAINING_DOCUMENTS = 6_000
THRESHOLD = 0.3
REPEAT_BYTES = 8
REPEAT_BINS = 4096

# Kinds of bytes; every other printable character is a kind of symbol.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,", "!", "?;:", "|",
         "'\"()", "*&%$#@", "-_/\\", "<>{}[]=+~^`"]
CONTROL, MIDDLE, LEAD = 13, 14, 15  # control characters; later and first bytes of longer characters
KIND_COUNT = 16
FEATURES = KIND_COUNT**2 + 3


def _kind_table() -> np.ndarray:
    table = np.full(256, CONTROL, np.int64)
    for kind, letters in enumerate(KINDS):
        table[list(letters.encode())] = kind
    table[0x80:0xC0], table[0xC0:] = MIDDLE, LEAD
    return table


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage of ``texts`` (binary), and the number of passages
    of each text; an empty text has one empty passage."""
    lengths = np.array([len(t.as_buffer()) for t in texts], np.int64)
    data = np.frombuffer(b"".join(t.as_py() for t in texts) + b" " * REPEAT_BYTES, np.uint8)
    total = int(lengths.sum())
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    first = np.cumsum(counts) - counts
    starts = np.cumsum(lengths) - lengths
    passage = np.repeat(first, lengths) + (np.arange(total) - np.repeat(starts, lengths)) // PASSAGE_BYTES
    size = np.bincount(passage, minlength=int(counts.sum())).astype(np.float32)

    kinds = _kind_table()[data]
    following = kinds[1:total + 1].copy()
    following[(starts + lengths - 1)[lengths > 0]] = KINDS.index(" ")
    pairs = np.bincount((passage * KIND_COUNT + kinds[:total]) * KIND_COUNT + following, minlength=len(size) * KIND_COUNT**2)
    window = np.zeros(total, np.uint64)
    for i in range(REPEAT_BYTES):
        window = (window << np.uint64(8)) | data[i:total + i]
    bins = (window * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - REPEAT_BINS.bit_length() + 1)
    seen = np.zeros((len(size), REPEAT_BINS), bool)
    seen[passage, bins.astype(np.int64)] = True

    safe = np.maximum(size, 1)
    expected = REPEAT_BINS * (1 - np.exp(-safe / REPEAT_BINS))
    features = np.empty((len(size), FEATURES), np.float32)
    features[:, :-3] = np.sqrt(pairs.reshape(len(size), -1) / safe[:, None])
    features[:, -3] = seen.sum(1) / expected
    features[:, -2] = np.log1p(size) / 7
    features[:, -1] = np.repeat(np.log1p(lengths) / 14, counts)
    return features, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """``score = sigmoid(c . sum(a_k h_k) + d)`` with ``h = tanh(W x + b)`` for each passage
    and weights ``a = softmax(w . (tanh(V h) * sigmoid(U h)))`` over those of a document."""

    def __init__(self, hidden: int = 32, gate: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"W": (FEATURES, hidden), "b": (hidden,), "V": (hidden, gate), "U": (hidden, gate), "w": (gate,),
                  "c": (hidden,), "d": (1,)}
        self.weights = {k: (rng.normal(0, s[0] ** -0.5, s) if k not in "bd" else np.zeros(s)).astype(np.float32)
                        for k, s in shapes.items()}

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.weights, np.cumsum(counts) - counts
        h = np.tanh(x @ p["W"] + p["b"])
        t, g = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        e = (t * g) @ p["w"]
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), counts))
        a /= np.repeat(np.add.reduceat(a, starts), counts)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "y": _sigmoid(z @ p["c"] + p["d"])}

    def score(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How likely each document is of good quality."""
        return self._forward(x, counts)["y"]

    def _gradients(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.weights, self._forward(x, counts)
        starts = np.cumsum(counts) - counts
        dy = (f["y"] - labels) / len(labels)
        dz = np.repeat(dy, counts)[:, None] * p["c"]
        da = (dz * f["h"]).sum(1)
        de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts), counts))
        dt = de[:, None] * p["w"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * p["w"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ p["V"].T + dg @ p["U"].T) * (1 - f["h"] ** 2)
        return {"W": x.T @ dh, "b": dh.sum(0), "V": f["h"].T @ dt, "U": f["h"].T @ dg, "w": (f["t"] * f["g"]).T @ de,
                "c": f["z"].T @ dy, "d": dy.sum(keepdims=True)}

    def fit(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 1600, batch: int = 128,
            rate: float = 3e-3, decay: float = 1e-4, seed: int = 7) -> AttentionModel:
        """Adam on the log loss of the documents' labels (0 or 1)."""
        rng, starts, step = np.random.default_rng(seed), np.cumsum(counts) - counts, 0
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        while step < steps:
            shuffled = rng.permutation(len(counts))
            for i in range(0, len(shuffled), batch):
                docs, step = shuffled[i:i + batch], step + 1
                rows = np.concatenate([np.arange(starts[d], starts[d] + counts[d]) for d in docs])
                for k, g in self._gradients(x[rows], counts[docs], labels[docs]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    spread[k] += 0.001 * (g * g - spread[k])
                    move = mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] -= (rate * (move + decay * self.weights[k])).astype(np.float32)
        return self


def held_out(id_col: str) -> Column:
    """One document in five never serves for training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          most: int = TRAINING_DOCUMENTS) -> AttentionModel | None:
    """A model fitted to at most ``most`` labelled documents, picked by a hash of their
    id, without those held out.  Rows without id or label are left out; None if none remain."""
    usable = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~held_out(id_col))
    picked = (usable.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in by_bytes(batch.column(2), BATCH_BYTES):
                x, counts = encode_passages(texts)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(done, len(texts)).columns[:2],
                     pa.array([x[e - n:e].tobytes() for e, n in zip(ends, counts)], pa.binary())], ["id", "label", "x"])
                done += len(texts)

    # at most ``most`` rows of two numbers are broadcast
    chosen = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rows = (chosen.join(F.broadcast(picked), "id").select(F.col("id").cast("string"), "label", "text")
            .mapInArrow(encode, "id string, label double, x binary").toPandas().sort_values(["id", "x"]))
    if rows.empty:
        return None
    bags = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["x"]]
    return AttentionModel().fit(np.concatenate(bags), np.array([len(b) for b in bags]), rows["label"].to_numpy(np.float32))


def _scores(model: AttentionModel | None, texts: pa.Array) -> np.ndarray:
    """Scores of ``texts`` (binary); without a model every text has 1."""
    if model is None or not len(texts):
        return np.ones(len(texts))
    return np.concatenate([model.score(*encode_passages(t)) for t in by_bytes(texts, BATCH_BYTES)]).astype(np.float64)


def score_documents(df: DataFrame, model: AttentionModel | None, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from
    ``threshold`` on) for every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(_scores(model, batch.column(2)))],
                                             ["doc_id", "held_out", "score"])

    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), held_out(id_col).alias("held_out"),
                     F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return (rows.mapInArrow(run, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def only_good(df: DataFrame, model: AttentionModel | None, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``df`` that score at least ``threshold``, all columns as they are."""
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).fill_null(b"")
            yield batch.filter(pa.array(_scores(model, texts) >= threshold))

    return map_arrow(df, run)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train(docs, read_table(spark, data_dir, "labels")))
