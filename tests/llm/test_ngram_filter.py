import re
from collections import Counter
from math import log10

import numpy as np
import pytest

from tidemark.llm import ngram_filter


def tokens_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]  # the last is the end


@pytest.fixture
def roomy(monkeypatch):
    """A filter with so much room that it makes no mistakes on a few rows."""
    monkeypatch.setattr(ngram_filter, "BITS_PER_ENTRY", 4000)


@pytest.mark.parametrize("model_bytes, piece", [(1 << 28, 1 << 22), (100_000, 50)])
def test_scores_equal_a_plain_count(docs, rows, no_docs, spark, roomy, monkeypatch, model_bytes, piece):
    monkeypatch.setattr(ngram_filter, "COUNT_BYTES", piece)
    monkeypatch.setattr(ngram_filter, "SCORE_BYTES", piece)
    text = [(30, "One two THREE four\x0bfive unseen\x85word ÀB àb"), (30, "three four one two"), (31, "never seen")]
    counts = ngram_filter.count_texts(docs, model_bytes=model_bytes)
    assert (len(counts.bounds) > 3) == (model_bytes == 100_000)
    got = ngram_filter.score_texts(docs.select("doc_id", "text").union(spark.createDataFrame(text, "doc_id long, text string")), counts)

    train = [tokens_of(t) for _, t in rows]
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip([None, *t], t))
    total, known = sum(words.values()), ngram_filter.levels()
    expected = []
    for i, t in rows + text:
        t = tokens_of(t)
        p = {w: (words[w] + 0.1) / (total + 0.1 * (len(words) + 1)) for w in t}
        score = 0.0
        for before, word in zip([None, *t], t):
            n = max([k for k in known.tolist() if k <= pairs[before, word]], default=0)
            score += log10((n + ngram_filter.WEIGHT * p[word]) / (words[before] + ngram_filter.WEIGHT))
        expected.append((str(i), len(t), sum(w in words for w in t), sum(log10(p[w]) for w in t), score))
    found = sorted((str(r.doc_id), *r[1:]) for r in got.collect())
    assert [r[:3] for r in found] == [r[:3] for r in sorted(expected)]
    assert np.allclose([r[3:] for r in found], [r[3:] for r in sorted(expected)], rtol=1e-9)
    assert counts.tokens == total and counts.kinds == len(words)


def test_empty_tables(docs, no_docs):
    empty = ngram_filter.count_texts(no_docs)
    scored = ngram_filter.score_texts(docs, empty).collect()
    assert len(scored) == docs.count() and all(r.n_known == 0 and r.base_score == 0 for r in scored)
    assert ngram_filter.score_texts(no_docs, ngram_filter.count_texts(docs)).count() == 0


def test_filter_never_loses_a_count_and_seldom_invents_one():
    random = np.random.default_rng(1)
    keys, counts = np.unique(random.integers(0, 1 << 63, 50_000, np.uint64)), None
    counts = random.zipf(1.6, len(keys)).clip(1, 10**9)
    cells = ngram_filter.build_filter(keys, counts)
    model = ngram_filter.Model(keys[:0], counts[:0], cells, np.zeros(1, int), np.array([len(cells)]), 1, 0, 0)
    levels = ngram_filter.levels()
    true = levels[np.searchsorted(levels, counts, side="right") - 1]
    found = model.pair_counts(keys, np.zeros(len(keys), int))
    assert (found >= true).all() and (found > true).mean() < 0.03
    absent = model.pair_counts(random.integers(1 << 63, 1 << 64, 50_000, np.uint64), np.zeros(50_000, int))
    assert (absent > 0).mean() < 0.03
