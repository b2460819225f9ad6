"""Trending words of a live chat: late messages revise published hours, whatever the batches."""

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.jobs.trends import DELAY_MS, trending_words

HOUR, MINUTE = 3_600_000, 60_000
MESSAGES = [  # made-up chat messages (ts_ms, body) in order of arrival
    (10, "b a  a"), (HOUR - 1, "É b é"), (HOUR + 5_000, None), (20, "b on-time"), (HOUR + 5_001, ""), (30, "a late"),
    (2 * HOUR, "x " * 3), (40, "late again"), (HOUR + 5, " ".join("abcdefghijklm")), (HOUR + 30 * MINUTE + 5_002, "m"),
    (50, "too late"), (60, None), (3 * HOUR, "last\tword")]


def plain(messages):
    newest, words, late, expired = None, defaultdict(Counter), Counter(), []
    for i, (ts, body) in enumerate(messages):
        hour = ts - ts % HOUR
        behind = -1 if newest is None else newest - DELAY_MS - (hour + HOUR - 1)
        if behind >= 30 * MINUTE:
            expired.append(i)
        elif body is not None:
            words[hour].update(w for w in body.split(" ") if w)
            late[hour] += behind >= 0
        newest = max(ts, newest or 0)
    top = [(hour, i + 1, w, n, late[hour]) for hour, found in words.items()
           for i, (w, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:10])]
    return sorted(top), expired


@pytest.mark.parametrize("rows", [1, 100])
def test_hours_are_revised_until_they_expire(spark, rows):
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder, out = (tempfile.mkdtemp(prefix="tidemark-trends-") for _ in range(2))
    for n, i in enumerate(range(0, len(MESSAGES), rows)):
        part = [{"msg_id": i + k, "ts_ms": t, "sender": "u", "body": b, "tags": None} for k, (t, b) in enumerate(MESSAGES[i:i + rows])]
        path = f"{folder}/chat_messages-{n:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(part, pa.schema(
            [("msg_id", pa.int64()), ("ts_ms", pa.int64()), ("sender", pa.string()), ("body", pa.string()), ("tags", pa.string())])), path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))  # files are read from the oldest on
    expected, expired = plain(MESSAGES)
    assert expired and any(r[4] for r in expected)

    def found(df):
        return sorted(map(tuple, df.withColumn("hour_start", F.unix_millis("hour_start")).collect()))

    assert found(trending_words(spark, folder, out, max_files_per_trigger=1)) == expected
    assert found(trending_words(spark, folder, out, closed_only=True)) == [r for r in expected if r[0] < 2 * HOUR]  # the third hour is not over
    assert sorted(r.msg_id for r in spark.read.parquet(f"{out}/expired/batch-*").collect()) == expired
    last = sorted(n for n in os.listdir(f"{out}/open_hours") if n.startswith("batch-"))[-1]
    hours = {r.start_ms for r in spark.read.parquet(f"{out}/open_hours/{last}").collect()}
    assert hours == {None, 2 * HOUR, 3 * HOUR}  # hours that can no longer change have left the state
