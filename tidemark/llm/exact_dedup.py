"""Exact duplicates: which documents hold the same text, and which one stays.

Copies are merged in three steps, each an aggregate over digest *and* text, so
two texts are merged only if they are equal and never because a digest collides:

1. every task merges the copies it holds itself (map-side combining);
2. the survivors meet by digest, text and a salt drawn from the task that sends them.
   A task sends one row for a text, however many copies it holds, and the senders of a
   text that every task holds are spread over ``salts`` receivers;
3. the at most ``salts`` survivors of a text are combined.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table

SALTS = 16

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _merged(rows: DataFrame, digest: Column, salts: int, best) -> DataFrame:
    """One row per distinct ``text`` of ``rows`` with ``best`` (an aggregate over
    the column ``best``) and the number of copies ``n``."""
    keyed = rows.withColumns({"digest": digest, "salt": F.spark_partition_id() % salts, "n": F.lit(1)})
    for keys in (["digest", "text", "salt"], ["digest", "text"]):
        keyed = keyed.groupBy(*keys).agg(best("best").alias("best"), F.sum("n").alias("n"))
    return keyed


def copy_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS,
                digest: Column | None = None) -> DataFrame:
    """One row per distinct text: ``text``, ``keep_id`` (its largest id) and
    ``group_size``.

    A null text counts as empty.  Null ids lose against any other id; a group
    without ids has a null ``keep_id``.  ``digest`` (an expression over the column
    ``text``) only spreads the work: any value gives the same groups.
    """
    rows = df.select(F.col(id_col).alias("best"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digest = F.xxhash64("text") if digest is None else digest
    return (_merged(rows, digest, salts, F.max)
            .select("text", F.col("best").alias("keep_id"), F.col("n").alias("group_size")))


def mark_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """Every row's id with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Groups are formed by ``copy_groups``; each document then finds its group by
    the SHA-256 of its text, so texts are not moved again.  A group is first handed to each salt that
    its documents have, so that those of a very common text are spread over ``salts`` tasks here too.  Rows that share the
    largest id of their text are all kept; so are all rows of a group without
    ids.  An empty table gives an empty result.
    """
    sha = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    docs = df.select(F.col(id_col).alias("doc_id"), sha.alias("text_sha256"), F.pmod(F.xxhash64(id_col), F.lit(salts)).alias("salt"))
    groups = (copy_groups(df, id_col, text_col, salts)
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    by_salt = docs.select("text_sha256", "salt").distinct().join(groups, "text_sha256")
    return (docs.join(by_salt, ["text_sha256", "salt"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def without_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """``df`` with one row for each distinct text, the one with the largest id.

    All columns are kept as they are.  The whole surviving row travels through
    the same three merging steps, so no join is needed and rows without an id, or
    repeated ones, leave exactly one row too.  A null text counts as empty; if
    both occur, the surviving row keeps its own value.
    """
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(df.columns) if c != text_col])
    own = F.struct(F.col(id_col), F.to_json(row), F.col(text_col).isNull())
    rows = df.select(F.struct(own.alias("rank"), row.alias("row"), F.col(text_col).isNull().alias("no_text")).alias("best"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    out = _merged(rows, F.xxhash64("text"), salts, lambda c: F.max_by(c, F.col(c)["rank"]))
    text = F.when(~F.col("best.no_text"), F.col("text"))
    return out.select(*[text.alias(c) if c == text_col else F.col(f"best.row.c{i}").alias(c)
                        for i, c in enumerate(df.columns)])


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-copy groups of all documents."""
    return mark_copies(read_table(spark, data_dir, "documents"))
