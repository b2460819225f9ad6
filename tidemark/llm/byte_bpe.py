"""Byte-level BPE ids from a tokenizer file, encoded by a compiled BPE engine.

``load`` reads the JSON file of a byte-level BPE tokenizer and gives the ids that
file defines, special tokens inside a text included.  tiktoken does the merging:
it yields the same ids about five times as fast as the library that the format
comes from.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np

from tidemark.llm.common import once_per_process

# How byte-level BPE cuts a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A word never reaches across a single space: it starts there at the latest.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
PART_CHARS = 1 << 18


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary: itself
    where it is printable Latin-1, else the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder for one tokenizer file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        merged = [ranks[bytes(letters[c] for c in left + right)] for left, right in model["merges"]]
        if spec["normalizer"] or model["end_of_word_suffix"] or merged != sorted(merged):
            raise ValueError(f"{path} is not a byte-level BPE whose ids follow the order of its merges")
        self.path = path
        self.size = max(*ranks.values(), *special.values()) + 1
        self._engine = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def _part(self, text: str, special: bool = True) -> np.ndarray:
        try:
            return self._engine.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:  # a run of blanks too long for its pattern matcher
            from tokenizers import Tokenizer

            slow = once_per_process(("byte_bpe_slow", self.path, special), lambda: Tokenizer.from_file(self.path))
            slow.encode_special_tokens = not special
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of a whole text as unsigned 32-bit integers.  Without ``special``, the
        names of special tokens are text like any other."""
        return np.concatenate([self._part(p, special) for p in parts(text)]) if len(text) > PART_CHARS else self._part(text, special)

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        return [self._engine.decode_single_token_bytes(i) for i in range(self.size)]

    def lengths(self, texts: list[str]) -> list[int]:
        """How many ids each text has, encoded as one batch."""
        try:
            return [len(ids) for ids in self._engine.encode_batch(texts, num_threads=1, allowed_special="all", disallowed_special=())]
        except ValueError:  # see _part
            return [len(self._part(text)) for text in texts]


def load(path: str) -> ByteBpe:
    """The encoder for the tokenizer file ``path``, built once in each process."""
    return once_per_process(("byte_bpe", path), lambda: ByteBpe(path))


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters whose ids, put together, are
    those of the whole; a stretch without any safe cut stays in one piece."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]
