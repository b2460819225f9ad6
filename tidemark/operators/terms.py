"""Which of many terms a text contains, found in one pass over the text.

The terms form an Aho-Corasick automaton: reading a text once, character by character,
meets every term in it, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark._ship import by_value

# Characters of terms in one automaton, which takes some 100 bytes for each.
AUTOMATON_CHARS = 2_000_000


def _search(terms: list[str]) -> Callable[[str], set[str]]:
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for term in terms:
        if term:  # the empty term is in every text
            automaton.add_word(term, term)
    always = {""} & set(terms)
    if not len(automaton):
        return lambda text: always
    automaton.make_automaton()
    return lambda text: always.union(found for _, found in automaton.iter(text))


def _map_texts(df: DataFrame, text: str, terms: list[str], added: str, run: Callable) -> DataFrame:
    """``run(batch, text column, search)`` over Arrow batches; its batches have one column more."""
    shared, at = df.sparkSession.sparkContext.broadcast(terms), df.columns.index(text)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _search(shared.value)
        for batch in batches:
            yield run(batch, batch.column(at).to_pylist(), find)

    return df.mapInArrow(search, StructType([*df.schema.fields, *StructType.fromDDL(added).fields]))


def flag_texts(df: DataFrame, text: str, terms: list[str], name: str) -> DataFrame:
    """``df`` with ``name``: whether ``text`` contains one of ``terms`` (false for a null text)."""

    def run(batch: pa.RecordBatch, texts: list[str | None], find: Callable) -> pa.RecordBatch:
        flags = pa.array([t is not None and bool(find(t)) for t in texts], pa.bool_())
        return pa.RecordBatch.from_arrays([*batch.columns, flags], [*batch.schema.names, name])

    return _map_texts(df, text, terms, f"`{name}` boolean", run)


def find_terms(df: DataFrame, text: str, terms: DataFrame, term: str, name: str = "term",
               automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """A row for each row of ``df`` and each different term that its ``text`` contains, as a
    case-sensitive substring: the columns of ``df`` without ``text``, and the term as ``name``.

    Null terms are ignored.  A list of more than ``automaton_chars`` characters is split among several
    automata, each of which reads all texts, so no task holds more than one.
    """
    distinct = terms.select(F.col(term).alias("t")).where("t IS NOT NULL").distinct()
    chars = distinct.agg(F.sum(F.char_length("t") + 1)).first()[0] or 0
    parts = max(1, math.ceil(chars / automaton_chars))

    def run(batch: pa.RecordBatch, texts: list[str | None], find: Callable) -> pa.RecordBatch:
        hits = [(i, found) for i, t in enumerate(texts) if t is not None for found in find(t)]
        rows = batch.take(pa.array([i for i, _ in hits], pa.int64()))
        blank = pa.nulls(len(hits), pa.string())  # the text has been read and is not passed on
        columns = [blank if c == text else rows.column(c) for c in rows.schema.names]
        return pa.RecordBatch.from_arrays([*columns, pa.array([f for _, f in hits], pa.string())], [*rows.schema.names, name])

    found = None
    for part in range(parts):
        own = [r.t for r in distinct.where(F.pmod(F.xxhash64("t"), F.lit(parts)) == part).collect()]
        more = _map_texts(df, text, own, f"`{name}` string", run).drop(text)
        found = more if found is None else found.union(more)
    return found


by_value(__name__)
