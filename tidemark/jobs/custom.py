"""Jobs that run user-supplied Python logic over chat messages."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.user import apply_row_function, map_with_setup
from tidemark.sources.tables import read_table


def message_words(row: dict):
    """A user flat-map: each whitespace-separated word of a message, lower-cased,
    with its position."""
    body = row["body"] or ""
    return [(row["msg_id"], i, w.lower()) for i, w in enumerate(body.split())]


def user_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a user flat-map to every chat message: one row per word."""
    msgs = read_table(spark, data_dir, "chat_messages").select("msg_id", "body")
    return apply_row_function(msgs, message_words, "msg_id long, word_no int, word string",
                              kind="flat_map")


def _setup(task_index: int) -> dict:
    # per-task resources: a compiled pattern and a row counter for this task
    return {"task": task_index, "pattern": re.compile(r"\S+"), "seen": 0}


def _count_words(state: dict, pdf: pd.DataFrame) -> pd.DataFrame:
    words = pdf["body"].map(lambda b: len(state["pattern"].findall(b)) if isinstance(b, str) else 0)
    start = state["seen"]
    state["seen"] += len(pdf)
    return pd.DataFrame({"msg_id": pdf["msg_id"], "task_index": state["task"],
                         "row_in_task": range(start + 1, start + 1 + len(pdf)),
                         "words": words.astype("int64")})


def _teardown(state: dict) -> None:
    state.clear()


def task_setup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each message with per-task setup and teardown; each
    row records the index of the task that handled it."""
    msgs = read_table(spark, data_dir, "chat_messages").select("msg_id", "body")
    return map_with_setup(msgs, _setup, _count_words, _teardown,
                          "msg_id long, task_index int, row_in_task long, words long")


from tidemark._ship import by_value

by_value(__name__)
