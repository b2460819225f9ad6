import hashlib
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest

from tidemark.llm import alignment


@pytest.fixture(scope="module")
def paths(tokenizers_dir):
    return f"{tokenizers_dir}/byte_bpe_50k.json", f"{tokenizers_dir}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def libraries(paths):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte = Tokenizer.from_file(paths[0])
    byte.encode_special_tokens = True
    return byte, SentencePieceProcessor(model_file=paths[1])


def plain(text, libraries):
    """Groups of token ids by a loop over all pairs of ends, with the libraries' own bytes."""
    byte, piece = libraries
    raw = f" {text}".encode()
    if not text:
        return []
    letters = alignment.byte_bpe.byte_letters()
    a = [(i, bytes(letters[c] for c in byte.id_to_token(i))) for i in byte.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if piece.is_byte(i) else p.replace("▁", " ").encode())
         for i in piece.encode(text) for p in [piece.id_to_piece(i)]]
    if b"".join(t for _, t in a) != raw or b"".join(t for _, t in b) != raw:
        return []
    ends = []
    for tokens in (a, b):
        at = 0
        ends.append([at := at + len(t) for _, t in tokens])
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        p, q = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append(([t for t, _ in a[i:p]], [t for t, _ in b[j:q]]))
        i, j = p, q
    return groups


def digest(groups):
    text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    return hashlib.sha256(text.encode()).hexdigest() if groups else ""


@pytest.mark.parametrize("part_chars", [40, 1 << 16])
def test_alignment_of_a_corpus_equals_a_plain_loop(docs, rows, no_docs, paths, libraries, spark, part_chars):
    own = [(20, "a mark ▁ that pieces use for a space"), (21, "unexplainable counterrevolutionaries, 12345!? \t\n end")]
    rows = [(i, t[:3000] if t else t) for i, t in rows + own]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    aligned = alignment.aligned_documents(df, *paths, part_chars=part_chars)
    got = alignment.rate_links(aligned, alignment.load(paths).size_b).collect()
    whole = [(i, plain(t, libraries)) for i, t in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in whole for a, b in groups)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expected = []
    for i, groups in whole:
        links = [(a[-1], b[-1]) for a, b in groups]
        expected.append((str(i), sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), digest(groups),
                         sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links)))
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == sorted(expected)
    none = alignment.aligned_documents(no_docs, *paths)
    assert alignment.rate_links(none, alignment.load(paths).size_b).count() == 0


def test_fragments_combine_in_any_order_from_any_byte_ranges(paths):
    pair = alignment.load(paths)
    text = "Unexplainable counterrevolutionaries, naïve 日本語 12345!?  it's"
    a, b = pair.a.encode(f" {text}", special=False).astype(int), np.array(pair.b.encode(text))
    ends_a, ends_b = np.cumsum(pair.sizes_a[a]), np.cumsum(pair.sizes_b[b])
    whole = pair.finish(next(pair.align([text])))
    random = np.random.default_rng(1)
    for _ in range(200):
        cuts = [0, *sorted(random.choice(np.arange(1, ends_a[-1]), random.integers(1, 9), replace=False)), ends_a[-1]]
        found = []
        for start, stop in zip(cuts, cuts[1:]):  # each token belongs to the range in which it ends
            in_a, in_b = (ends_a > start) & (ends_a <= stop), (ends_b > start) & (ends_b <= stop)
            found.append(pair.fragment(a[in_a], b[in_b], ends_a[in_a] - start, ends_b[in_b] - start))
        assert pair.finish(reduce(pair.combine, found)) == whole
        while len(found) > 1:
            i = random.integers(len(found) - 1)
            found[i:i + 2] = [pair.combine(found[i], found[i + 1])]
        assert pair.finish(found[0]) == whole
