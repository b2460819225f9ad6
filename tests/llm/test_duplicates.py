from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.exact_dedup import EXACT_COPIES_SQL, copy_groups, exact_copies, mark_copies, without_copies
from tidemark.llm.simhash import links, near_groups, simhash, without_near_copies


def texts(rows):
    return Counter(t or "" for _, t in rows)


def test_exact_copies_match_sql(spark, data_root):
    import duckdb

    path = f"{data_root}/sf0.01"
    sql = EXACT_COPIES_SQL.replace("FROM documents", f"FROM '{path}/documents.parquet'")
    expected = duckdb.sql(sql).fetchall()
    got = exact_copies(spark, path).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_groups_and_survivors(docs, rows, no_docs):
    groups = {r.text: (r.keep_id, r.group_size) for r in copy_groups(docs).collect()}
    assert {t: n for t, (_, n) in groups.items()} == texts(rows)
    assert groups["one two three four five six seven"] == (7, 3)
    assert groups[""] == (4, 3) and groups["without an id"] == (None, 2)
    marked = mark_copies(docs).collect()
    assert len(marked) == len(rows)
    assert sum(r.kept for r in marked if r.keep_id == 7) == 1
    assert copy_groups(no_docs).count() == mark_copies(no_docs).count() == without_copies(no_docs).count() == 0


def test_different_texts_with_one_digest_stay_apart(docs, rows):
    groups = copy_groups(docs, digest=F.lit(0), salts=3)
    assert {r.text: r.group_size for r in groups.collect()} == texts(rows)


def test_surviving_rows_are_whole(docs, rows):
    left = without_copies(docs)
    assert left.columns == docs.columns
    kept = [tuple(r) for r in left.collect()]
    assert Counter(r[1] or "" for r in kept) == Counter(texts(rows).keys())
    assert set(kept) <= {tuple(r) for r in docs.collect()}
    assert [r[0] for r in kept if (r[1] or "").startswith("one two")] == [7]


def brute_components(fps, most):
    root = {f: f for f in fps}
    for _ in fps:
        for a in fps:
            for b in fps:
                if (a ^ b).bit_count() <= most:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def signed(n):
    return n - (1 << 64) if n >> 63 else n


@pytest.mark.parametrize("most", [1, 2, 3, 5])
def test_links_are_all_pairs_within_the_distance(spark, most):
    import random

    rng = random.Random(most)
    fps = {0, (1 << 64) - 1}
    for _ in range(12):
        base = rng.getrandbits(64)
        fps |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, most + 1))) for _ in range(8)}
    found = links(spark.createDataFrame([(signed(f),) for f in fps], "fp long"), most).collect()
    expected = {frozenset((signed(a), signed(b))) for a in fps for b in fps if 0 < (a ^ b).bit_count() <= most}
    assert {frozenset(r) for r in found} == expected


def test_simhash_by_hand():
    import xxhash

    words = "The cat\tSAT on the mat".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(4)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash(b"The cat\tSAT  on the mat\n") == bits
    assert simhash(b"") == simhash(b" \n") == 0
    assert simhash(b"A b") == xxhash.xxh64_intdigest(b"a b", 42)


def test_near_groups(docs, rows, no_docs):
    got = near_groups(docs).collect()
    assert len(got) == len(rows)
    fps = {simhash((t or "").encode()) for _, t in rows}
    root = brute_components(fps, 3)
    first = {}
    for i, t in rows:
        r = root[simhash((t or "").encode())]
        first[r] = min((x for x in (first.get(r), i) if x is not None), default=None)
    expected = sorted((str(i), str(first[root[simhash((t or "").encode())]])) for i, t in rows)
    assert sorted((str(r.doc_id), str(r.first.doc_id)) for r in got) == expected
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    assert len({(r.doc_id, r.text or "") for r in left.collect()}) == len(set(root.values()))
    assert without_near_copies(no_docs).count() == 0


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(201, 260)] + [(300, 300), (401, 400), (400, 401)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {i: 0 for i in range(61)} | {i: 200 for i in range(200, 260)} | {400: 400, 401: 400}
    assert roots == expected
