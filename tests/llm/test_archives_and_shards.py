import base64
import hashlib
import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm.common import spread
from tidemark.llm.sharding import assign_shards, jump_hash
from tidemark.llm.warc import index_archives, merged, url_key, write_archives

PAGES = [  # made-up pages
    (1, "http://www.example.com/b?x=1", "<p>same</p>"), (2, "https://a.example.com/", "<p>same</p>"), (3, None, "<p>same</p>"),
    (4, "http://example.com/a", ""), (5, "not a url \n", None), (6, "http://example.com/a", "a\r\n\r\nWARC/1.1\r\né" * 9000),
    (None, "http://[bad", "no id"), (None, "http://example.org:8080/ü", "no id"), (7, "http://example.com/a", "twice"),
    (7, "http://example.com/a", "twice"),
]


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, size string")
    files = write_archives(pages, f"{tmp_path}/warc", file_bytes=500)
    assert files.count() > 1
    got = index_archives(files, f"{tmp_path}/warc").collect()
    assert [r.url_key for r in got] == sorted(url_key(r.url) for r in got)

    def entry(page, html):
        data = (html or "").encode()
        same = [i for i, _, h in PAGES if (h or "") == (html or "") and i is not None]
        first = max(same, default=None)
        return (str(page), len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                "response" if page == first else "revisit", None if page == first else first)

    assert (sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got)
            == sorted(entry(i, h) for i, _, h in PAGES))
    with open(got[0].file, "rb") as file:  # a record can be read by its place alone
        file.seek(got[0].offset)
        assert zlib.decompress(file.read(got[0].length), 31).startswith(b"WARC/1.1\r\n")


def test_small_payloads_are_stored_again_and_empty_tables_give_nothing(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    captures = index_archives(write_archives(pages, f"{tmp_path}/a", least_bytes=1000), f"{tmp_path}/a")
    assert {r.record_type for r in captures.collect()} == {"response"}
    assert index_archives(write_archives(pages.where("false"), f"{tmp_path}/b"), f"{tmp_path}/b").count() == 0


def test_many_files_are_read_by_many_tasks(spark):
    files = spark.range(50).selectExpr("cast(id as string) AS path")
    tasks = spread(files).selectExpr("path", "spark_partition_id() AS task").collect()
    assert len({r.path for r in tasks}) == 50 and len({r.task for r in tasks}) > 25


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=9))
def test_loser_tree_merges_stably(runs):
    expected = sorted((item, run, place) for run, items in enumerate(runs) for place, item in enumerate(items))
    assert [(runs[r][p], r, p) for r, p in merged(runs)] == expected


def test_url_keys_group_sites():
    assert url_key("http://www.Example.com/A?b=1") == "com,example)/a?b=1"
    assert url_key("https://blog.example.com:8443") == "com,example,blog:8443)/"
    assert url_key(None) == "" and url_key("plain") == "plain"


def test_jump_hash_moves_rows_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 40_000)
    before = jump_hash(keys, 1)
    assert not before.any()
    for shards in range(2, 30):
        after = jump_hash(keys, shards)
        moved = before != after
        assert (after[moved] == shards - 1).all()
        assert abs(moved.mean() - 1 / shards) < 0.02
        before = after


def test_shards_and_slots(docs, rows, no_docs):
    for block_rows in (2, 1000):
        got = assign_shards(docs, 3, block_rows=block_rows).collect()
        expected = sorted((str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
        assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in got) == expected
        for shard in range(3):
            own = sorted((r.slot, r.doc_id is not None, r.doc_id or 0) for r in got if r.shard == shard)
            assert [s for s, _, _ in own] == list(range(len(own)))
            assert [x[1:] for x in own] == sorted(x[1:] for x in own)
        assert all(r.grown_shard in (r.shard, 3) for r in got)
    assert assign_shards(no_docs, 3).count() == 0
