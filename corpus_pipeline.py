"""From raw documents to training windows.

Four stages, each reading what the one before it kept: documents of poor quality go,
then exact copies, then near copies, and what is left is packed.  Every stage is
written to the shared folder before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.common import read_table, stored
from tidemark.llm.exact_dedup import without_copies
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import only_good, train
from tidemark.llm.simhash import without_near_copies


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, does not reject."""
    return only_good(docs, train(docs, read_table(spark, data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most three bits."""
    return without_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training windows."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality", drop_poor),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
