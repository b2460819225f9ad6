import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import byte_bpe, token_files, word_bpe
from tidemark.llm.packing import TIERS, pack, pack_documents, steps
from tidemark.llm.token_counts import count_tokens

TEXTS = st.lists(st.one_of(st.text(max_size=30), st.sampled_from([" ", "  ", "\n", "the", " it's", "<|endoftext|>", "ab" * 20, "\u0085"])),
                 max_size=8).map("".join)


@pytest.fixture(scope="module")
def byte_library(tokenizers_dir):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")


@pytest.fixture(scope="module")
def word_library(tokenizers_dir):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(f"{tokenizers_dir}/word_bpe_49k.json")


def ids_of(library, text, *end):
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, *end], "<u4")


def test_byte_ids_equal_the_library(byte_library, tokenizers_dir, monkeypatch):
    encoder = byte_bpe.load(f"{tokenizers_dir}/byte_bpe_50k.json")

    @settings(max_examples=300, deadline=None)
    @given(TEXTS)
    def check(text):
        expected = ids_of(byte_library, text).tolist()
        assert encoder.encode(text).tolist() == expected
        assert np.concatenate([encoder.encode(p) for p in byte_bpe.parts(text, 5)]).tolist() == expected

    check()
    blanks = " " * 1_500_000 + "x"  # more than the fast engine can match
    assert encoder.lengths(["a b", blanks]) == [len(ids_of(byte_library, t)) for t in ("a b", blanks)]


def test_word_ids_and_decoding_equal_the_library(word_library, tokenizers_dir):
    encoder = word_bpe.load(f"{tokenizers_dir}/word_bpe_49k.json", word_bpe.word_patterns())

    @settings(max_examples=300, deadline=None)
    @given(st.lists(TEXTS, max_size=4))
    def check(texts):
        for text, ids in zip(texts, encoder.encode(texts)):
            expected = ids_of(word_library, text)
            assert np.frombuffer(ids, "<u4").tolist() == expected.tolist()
            assert encoder.decode(ids) == word_library.decode(expected.tolist(), skip_special_tokens=False)

    check()
    # letters whose lower case came with later Unicode versions, a final sigma, a combining accent
    texts = ["\u1c89x", "\U00010d50\U00010d51", "\ua7cb", "ΑΣ ΑΣ1", "e\u0301\u0130"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [ids_of(word_library, t).tolist() for t in texts]


def test_encoding_documents(docs, rows, no_docs, word_library, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    got = word_bpe.decode_documents(word_bpe.encode_documents(docs, path), path).collect()
    expected = [(str(i), ids_of(word_library, t).tobytes()) for i, t in rows]
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in got) == sorted(expected)
    assert word_bpe.encode_documents(no_docs, path).count() == 0


def test_token_counts(docs, rows, no_docs, byte_library, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    got = count_tokens(docs, path, batch_bytes=100).collect()
    expected = [(str(i), len((t or "").encode()), n := len(ids_of(byte_library, t)), n > 1024) for i, t in rows]
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in got) == sorted(expected)
    assert count_tokens(no_docs, path).count() == 0


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=50))
def test_variable_length_round_trip(numbers):
    control, data = token_files.to_bytes(np.array(numbers, np.uint32))
    back, used = token_files.from_bytes(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), len(numbers))
    assert back.tolist() == numbers and used == len(data) and len(control) == -(-len(numbers) // 4)


@pytest.mark.parametrize("file_rows", [3, 1000])
def test_token_files(docs, rows, no_docs, byte_library, tokenizers_dir, tmp_path, file_rows):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    files = token_files.write_token_files(docs, f"{tmp_path}/ids", path, end_id=2, file_rows=file_rows)
    assert (files.count() > 2) == (file_rows == 3)  # rows without an id have a file of their own
    got = sorted(token_files.read_token_files(files, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) // 4 for r in got)])[:-1].tolist()
    expected = [(str(i), ids_of(byte_library, t, 2).tobytes()) for i, t in rows]
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in got) == sorted(expected)
    none = token_files.write_token_files(no_docs, f"{tmp_path}/none", path, end_id=2)
    assert token_files.read_token_files(none, f"{tmp_path}/none").count() == 0


@given(st.lists(st.integers(1, 9000), max_size=60))
def test_every_token_is_packed_once_in_full_windows(lengths):
    windows = pack(lengths)
    pieces = sorted(p for _, ps in windows for p in ps)
    at = dict.fromkeys(range(len(lengths)), 0)
    for doc, start, length in pieces:
        assert start == at[doc] and length > 0
        at[doc] += length
    assert list(at.values()) == lengths
    totals = [(context, sum(n for _, _, n in ps)) for context, ps in windows]
    assert all(total <= context and context in TIERS for context, total in totals)
    assert sum(total < context for context, total in totals) <= 1
    step_of = steps(windows, 4 * TIERS[-1])
    for step in set(step_of):
        own = [windows[i][0] for i, s in enumerate(step_of) if s == step]
        assert len(set(own)) == 1 and sum(own) <= 4 * TIERS[-1]


def test_packed_documents(docs, rows, no_docs, byte_library, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    got = pack_documents(docs.coalesce(1), path, group_tokens=20_000).collect()
    whole = {(str(i), len(x)): x for i, t in rows for x in [ids_of(byte_library, t, 1)]}
    for r in got:
        ids = whole[str(r.doc_id), r.doc_tokens][r.start:r.start + r.length]
        if (r.doc_id, r.doc_tokens) != (8, 2):  # two texts share this id and length
            assert zlib.crc32(ids.tobytes()) == r.ids_crc32
    assert sum(r.length for r in got) == sum(len(ids_of(byte_library, t, 1)) for _, t in rows)
    windows = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
    assert max(windows.values()) <= 2048
    assert pack_documents(no_docs, path).count() == 0
