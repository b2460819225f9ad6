"""Login lockouts on a live stream, compared with one pass over each user's whole history."""

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from tidemark.jobs import lockouts
from tidemark.jobs.logins import login_event_parse

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def land(folder, part, lines):
    """Made-up attempts ``(line_no, user, type, second)`` as a log file."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    text = [f"{u},192.0.2.1,{t},{START + timedelta(seconds=s):%Y-%m-%d %H:%M:%S}" for _, u, t, s in lines]
    path = f"{folder}/login_log-{part:03d}.parquet"
    pq.write_table(pa.table({"line_no": pa.array([r[0] for r in lines], pa.int64()), "line": text}), path)
    os.utime(path, (1_700_000_000 + part, 1_700_000_000 + part))


def plain(attempts):
    """Locks of ``(user, second, line, type)`` by a loop that keeps the whole history of a user."""
    found = []
    for user in {a[0] for a in attempts}:
        free, end, lock = [], None, None
        for _, second, line, kind in sorted(a for a in attempts if a[0] == user):
            if end is not None and second < end:
                lock[3] += 1
                lock[4] += kind == "success"
                continue
            free.append((second, kind))
            last = free[-3:]
            if len(last) == 3 and all(k == "fail" for _, k in last) and second - last[0][0] < 60:
                lock, end, free = [line, user, second, 0, 0], second + 900, []
                found.append(lock)
    return sorted(map(tuple, found))


def rows(df):
    return sorted((r.line_no, r.user_id, r.s, r.refused, r.refused_successes)
                  for r in df.withColumn("s", F.unix_seconds("locked_at") - int(START.timestamp())).collect())


def test_a_fourth_failure_is_refused_and_the_end_is_not(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-lockouts-")
    land(folder, 0, [(i, "u", "fail", s) for i, s in enumerate([0, 10, 20, 30, 920])])
    assert rows(lockouts.login_lockouts(spark, folder)) == [(2, "u", 20, 1, 0)]


def test_late_attempts_and_restarts_change_nothing(spark):
    draw = random.Random(4)
    attempts, second = [], 0
    for line in range(240):
        second += draw.choice([0, 5, 15, 15, 40, 400])
        attempts.append((draw.choice("ab"), second, line, draw.choice(["fail", "fail", "fail", "success", "FAIL"])))
    expected = plain(attempts)
    assert len(expected) > 5 and any(r[3] for r in expected)
    late = sorted(attempts, key=lambda a: a[1] + draw.randrange(900))  # up to 15 minutes out of order
    folder, out = (tempfile.mkdtemp(prefix="tidemark-lockouts-") for _ in range(2))
    parts = [late[i:i + 40] for i in range(0, 240, 40)]
    for stop in (0, 3):  # the second run resumes the first one's states and timers
        for n in range(stop, stop + 3):
            land(folder, n, [(line, user, kind, s) for user, s, line, kind in parts[n]])
        got = lockouts.login_lockouts(spark, folder, f"{out}/reports", lateness="16 minutes", max_files_per_trigger=1)
    assert rows(got) == expected
    reports = spark.read.parquet(f"{out}/reports").groupBy("line_no", "status").count().collect()
    ended = {r.line_no for r in reports if r.status == "ended"}
    assert all(r["count"] == 1 for r in reports if r.status == "ended") and {r[0] for r in expected[:-3]} <= ended


def test_a_user_costs_one_read_and_one_write_of_state():
    calls = []

    class State:
        value = None

        def get(self):
            calls.append("get")
            return self.value

        def update(self, value):
            calls.append("update")
            self.value = value

        def clear(self):
            calls.append("clear")
            self.value = None

    class Handle:
        def getValueState(self, name, schema):
            return State()

        def registerTimer(self, at):
            calls.append("timer")

    processor = lockouts.Lockouts()
    processor.init(Handle())
    begun = list(processor._judge("u", [(s * 1000, s, "fail") for s in (0, 10, 20, 30)], 0))
    assert [(r.line_no, r.refused, r.status) for r in begun] == [(20, 1, "locked")]
    assert sorted(calls) == ["get", "timer", "update"]
    ended = list(processor._judge("u", [], 920_000))
    assert [(r.line_no, r.refused, r.status, r.version) for r in ended] == [(20, 1, "ended", 2)]
    assert calls[3:] == ["get", "update"]


def test_a_checkpoint_with_three_states_a_user_is_resumed(spark, monkeypatch):
    class Earlier(StatefulProcessor):
        """Keeps attempts as an earlier release did, without judging them."""

        def __init__(self, resumed):
            pass

        def init(self, handle):
            self.final = handle.getValueState("final", "failures array<long>, lock array<long>, version long")
            self.waiting = handle.getListState("waiting", "time long, line long, kind string")
            self.reported = handle.getMapState("reported", "line long", "lock array<long>")

        def handleInputRows(self, key, rows, timerValues):
            self.final.update(([], None, 0))
            self.waiting.put([(r.time, r.line_no, r.type) for r in rows])
            return iter([])

    folder, out = (tempfile.mkdtemp(prefix="tidemark-lockouts-") for _ in range(2))
    land(folder, 0, [(0, "u", "fail", 0), (1, "u", "fail", 10)])
    with monkeypatch.context() as patch:
        patch.setattr(lockouts, "Lockouts", Earlier)
        assert rows(lockouts.login_lockouts(spark, folder, f"{out}/reports")) == []
    land(folder, 1, [(2, "u", "fail", 20), (3, "u", "success", 30), (4, "v", "fail", 30)])
    assert rows(lockouts.login_lockouts(spark, folder, f"{out}/reports")) == [(2, "u", 20, 1, 1)]


def test_whole_log(spark, data_root):
    events = login_event_parse(spark, f"{data_root}/sf0.001").select(
        "user_id", F.unix_seconds("event_time") - int(START.timestamp()), "line_no", "type").collect()
    assert rows(lockouts.login_lockouts(spark, f"{data_root}/sf0.001")) == plain([tuple(e) for e in events])
