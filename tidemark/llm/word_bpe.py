"""BPE with word ends, encoding all distinct words along a shared trie.

The last token of a text's BPE encoding determines the rest: it is the one token
ending there that stands correctly after the last token of what comes before it.  So
the last token of every prefix is a state that can be handed on from prefix to
longer prefix.  Distinct words are walked as a trie, depth first (which is their
sorted order, the stack being the path from the root), and a prefix that many words
share is encoded once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import byte_letters
from tidemark.llm.common import map_arrow, once_per_process, read_table
from tidemark.llm.token_counts import by_bytes

# How a text is cut into words, with the characters that count as letters, numbers and blanks.
WORDS = "'(?:s|t|re|ve|m|ll|d)|[{letters}]+|[{numbers}]|[^{blanks}{letters}{numbers}]+"
KNOWN_WORDS = 250_000
KNOWN_PAIRS = 500_000
BATCH_BYTES = 4 << 20


def characters(kind: str, every: str) -> str:
    """The characters in ``every`` of a class such as ``\\p{L}``, as ranges for a pattern.

    Unicode versions differ between regular-expression engines, so the tokenizer library
    itself is asked.
    """
    from tokenizers import Regex, pre_tokenizers

    runs = pre_tokenizers.Split(Regex(f"{kind}+"), "removed", invert=True).pre_tokenize_str(every)
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run, _ in runs)


def word_patterns() -> tuple[str, str]:
    """``WORDS`` for texts within Latin-1, whose small character sets match much faster,
    and for all others.  Worked out once, on the driver."""

    def make() -> tuple[str, str]:
        latin = "".join(map(chr, range(0x100)))
        every = latin + "".join(map(chr, [*range(0x100, 0xD800), *range(0xE000, 0x110000)]))
        return tuple(WORDS.format(letters=characters(r"\p{L}", c), numbers=characters(r"\p{N}", c), blanks=characters(r"\s", c))
                     for c in (latin, every))

    return once_per_process("word_patterns", make)


class WordBpe:
    """Encoder and decoder for one tokenizer file (BPE over bytes, lower case, a mark
    at the end of each word).  Words and token pairs met before are remembered, up
    to a fixed number."""

    def __init__(self, path: str, patterns: tuple[str, str]):
        from tokenizers import normalizers

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"]
        self.inner = {t: i for t, i in self.ids.items() if not t.endswith(end)}
        self.final = {t.removesuffix(end): i for t, i in self.ids.items() if t.endswith(end)}
        self.tokens = {i: t for t, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        self.longest = max(map(len, [*self.inner, *self.final]))
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: rank of its merge and the two halves
        for rank, (left, right) in enumerate(model["merges"]):
            pair = self.ids[left], self.ids[right]
            self.rank[pair] = rank
            self.made.setdefault(self.ids[left + right], (rank, *pair))
        self.letters = {b: c for c, b in byte_letters().items()}
        self.latin_words, self.all_words = (re.compile(p).findall for p in patterns)
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str
        self.known: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _stands(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side.

        Undoes the merges at the border from the latest to the earliest.  The border
        would have been merged away if the two symbols meeting there form a merge that
        comes before the one undone last; equal merges happen from left to right.
        """
        before = len(self.rank)
        while True:
            if self.rank.get((left, right), before) < before:
                return False
            a, b = self.made.get(left), self.made.get(right)
            if a and (not b or a[0] > b[0]):
                before, left = a[0], a[2]
            elif b:
                before, right = b[0] + 1, b[1]
            else:
                return True

    def stands(self, left: int, right: int) -> bool:
        """``_stands``, remembered."""
        if len(self.pairs) >= KNOWN_PAIRS:
            self.pairs.clear()
        known = self.pairs[left, right] = self._stands(left, right)
        return known

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each distinct word with its ids as little-endian 32-bit integers."""
        inner, final, longest, pairs, stands = self.inner.get, self.final.get, self.longest, self.pairs, self.stands
        spelled = sorted((w if w.isascii() and w.isprintable() else "".join(map(self.letters.__getitem__, w.encode())), w) for w in words)
        last, size = [-1], [0]  # by prefix length: its last token, and that token's length
        above = ""
        for path, word in spelled:
            n = len(path)
            shared, most = 0, min(len(last) - 1, n - 1)
            while shared < most and path[shared] == above[shared]:
                shared += 1
            del last[shared + 1:], size[shared + 1:]
            for stop in range(shared + 1, n + 1):
                token_of = inner if stop < n else final
                for start in range(stop - 1, max(-1, stop - longest - 1), -1):
                    token = token_of(path[start:stop])
                    if token is not None and (not start or pairs.get((last[start], token)) or (
                            (last[start], token) not in pairs and stands(last[start], token))):
                        break
                last.append(token)
                size.append(stop - start)
            found, stop = [], n
            while stop:
                found.append(last[stop])
                stop -= size[stop]
            last.pop()  # the word's end belongs to this word alone
            size.pop()
            above = path
            yield word, np.array(found[::-1], "<u4").tobytes()

    def find_words(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.all_words(text)
        return self.latin_words(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = []
        for text in texts:
            found: list[str] = []
            for i, part in enumerate(self.split_special(text)):
                if i % 2:
                    found.append(part)
                else:  # beyond ASCII, lower case depends on the Unicode version, so the library gives it
                    found += self.find_words(part.lower() if part.isascii() else self.normal(part))
            split.append(found)
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = set().union(*split)
        for word in new & self.special.keys():
            self.known[word] = np.array([self.special[word]], "<u4").tobytes()
        self.known.update(self.encode_words(new - self.special.keys()))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, word-end marks included, with spaces between them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load(path: str, patterns: tuple[str, str]) -> WordBpe:
    """The encoder for the tokenizer file ``path``, built once in each process."""
    return once_per_process(("word_bpe", path), lambda: WordBpe(path, patterns))


def _map_column(df: DataFrame, column: str, out: str, kind: str, convert) -> DataFrame:
    """``df`` with a column ``out`` made from ``column``, batch by batch of a few MB."""
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for values in by_bytes(batch.column(at), BATCH_BYTES):
                rows = batch.slice(done, len(values))
                done += len(values)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(convert(values.to_pylist()))],
                                                 [*rows.schema.names, f"_{len(rows.columns)}"])

    return map_arrow(df, run, (out, kind))


def encode_documents(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit integers) for every row; a null
    text counts as empty and has no ids."""
    rows = df.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    patterns = word_patterns()
    return _map_column(rows, "text", "ids", "binary", lambda texts: load(tokenizer, patterns).encode(texts)).drop("text")


def decode_documents(df: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """``df`` with a column ``decoded``: the text its ids stand for."""

    patterns = word_patterns()

    def decode(rows: list[bytes]) -> list[str]:
        return [load(tokenizer, patterns).decode(ids) for ids in rows]

    return _map_column(df, ids_col, "decoded", "string", decode)


def encoded_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests of ids and text."""
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return decode_documents(encoded, tokenizer).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
