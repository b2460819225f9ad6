import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm.minhash import add_fingerprint, as_text, likeness
from tidemark.llm.quality import AttentionModel, document_quality, encode_passages, only_good, score_documents, train


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


@pytest.mark.parametrize("bins,bits", [(256, 4), (128, 8), (64, 1)])
def test_likeness_estimates_jaccard(spark, bins, bits):
    rng, pairs = random.Random(5), []
    for size in (1, 3, 20, 200, 1500):
        for share in (0, 0.3, 0.7, 1):
            for _ in range(6):
                a = [f"w{rng.getrandbits(40)}" for _ in range(size + 4)]
                b = a[:int(len(a) * share)] + [f"w{rng.getrandbits(40)}" for _ in range(len(a) - int(len(a) * share))]
                pairs.append((" ".join(a), " ".join(b)))
    df = spark.createDataFrame(pairs, "a string, b string")
    df = add_fingerprint(add_fingerprint(df, "a", "x", bins, bits), "b", "y", bins, bits)
    got = df.select("a", "b", likeness("x", "y", bins, bits).alias("near"), F.size("x").alias("n")).collect()
    errors = [r.near - len(shingles(r.a) & shingles(r.b)) / len(shingles(r.a) | shingles(r.b)) for r in got]
    spread = 1.2 / (bins**0.5 * (1 - 2.0**-bits))
    assert np.mean(np.abs(errors)) < spread and all(r.near == 1 for r in got if r.a == r.b)
    assert {r.n for r in got} == {bins * bits // 64}


def test_fingerprints_of_odd_rows(docs, rows, no_docs):
    got = add_fingerprint(docs, "text", "fp").select("doc_id", "text", "n", "_row", as_text("fp").alias("fp")).collect()
    assert len(got) == len(rows) and {len(r.fp) for r in got} == {256}
    by_words = {}
    for r in got:
        by_words.setdefault(" ".join((r.text or "").lower().split()), set()).add(r.fp)
    assert all(len(fps) == 1 for fps in by_words.values())
    different = [fps for words, fps in by_words.items() if not words.endswith(" other")]  # almost the text before it
    assert len(set.union(*different)) == len(different)
    assert add_fingerprint(no_docs, "text", "fp").count() == 0


def test_passages_cover_whole_texts_one_by_one():
    texts = [b"", b"abc", b"x" * 1024, b"Some words. " * 300, "é日本".encode() * 50]
    together, counts = encode_passages(pa.array(texts, pa.binary()))
    assert counts.tolist() == [1, 1, 1, 4, 1]
    alone = np.concatenate([encode_passages(pa.array([t], pa.binary()))[0] for t in texts])
    assert np.allclose(together, alone)


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    model = AttentionModel(hidden=4, gate=3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    x, counts, labels = rng.normal(size=(7, model.weights["W"].shape[0])), np.array([2, 1, 4]), np.array([1.0, 0.0, 1.0])

    def loss():
        y = model.score(x, counts)
        return -np.mean(labels * np.log(y) + (1 - labels) * np.log(1 - y))

    for name, gradient in model._gradients(x, counts, labels).items():
        at = tuple(rng.integers(0, n) for n in gradient.shape)
        value = model.weights[name][at]
        model.weights[name][at] = value + 1e-5
        above = loss()
        model.weights[name][at] = value - 1e-5
        assert abs((above - loss()) / 2e-5 - gradient[at]) < 1e-6
        model.weights[name][at] = value


def test_held_out_accuracy(spark, data_root):
    path = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{path}/labels.parquet")
    got = document_quality(spark, path).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert np.mean([r.predicted == r.quality for r in got]) > 0.97


def test_quality_of_odd_rows(spark, docs, rows, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 1), (6, None), (10, 0), (None, 0), (11, 1), (11, 1)], "doc_id long, quality int")
    model = train(docs, labels)
    got = score_documents(docs, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.held_out is not None for r in got)
    good = only_good(docs, model)
    assert good.columns == docs.columns and good.count() == sum(r.predicted for r in got)
    assert train(docs, labels.where("false")) is None
    assert only_good(docs, None).count() == len(rows)
    assert score_documents(no_docs, model).count() == only_good(no_docs, model).count() == 0
