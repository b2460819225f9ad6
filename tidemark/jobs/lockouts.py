"""Lockouts: users who fail to log in three times in a row within a minute are refused for a while."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from tidemark.functions.time import ms_to_timestamp
from tidemark.jobs.outputs import checkpoint_of
from tidemark.operators.parse import accepted, parse_login
from tidemark.session import fresh_path
from tidemark.sinks import fs
from tidemark.sources.tables import stream_table
from tidemark.streaming.processors import named_states, process_keys
from tidemark.streaming.sinks import exactly_once_files

FAILURES = 3
WITHIN_MS = 60_000
LOCKED_MS = 15 * 60_000

Lock = tuple[int, int, int, int]  # line that began it, its time, refused attempts, those that would have succeeded
REPORT = "user_id string, line_no long, locked_ms long, refused long, refused_successes long, status string, version long"
Report = Row(*(field.split()[0] for field in REPORT.split(", ")))
# failures in a row and last lock of a user's final attempts, last version, reported locks, and the attempts after the final ones
KNOWN = ("failures array<long>, lock array<long>, version long, reported array<array<long>>, "
         "times array<long>, lines array<long>, kinds array<string>")


def follow(failures: list[int], lock: Lock | None, attempts: Iterable[tuple[int, int, str]]) -> tuple[list[int], list[Lock]]:
    """Go on with ordered attempts ``(time, line, type)`` after the times of the last failures in a
    row and the last lock.  Returns the failures in a row and the locks, that one included."""
    failures, locks = list(failures), [lock] if lock else []
    for time, line, kind in attempts:
        if locks and time < locks[-1][1] + LOCKED_MS:
            begun_by, at, refused, successes = locks[-1]
            locks[-1] = (begun_by, at, refused + 1, successes + (kind == "success"))
            continue
        failures = [*failures, time][-FAILURES:] if kind == "fail" else []
        if len(failures) == FAILURES and time - failures[0] < WITHIN_MS:
            locks.append((line, time, 0, 0))
            failures = []
    return failures[1 - FAILURES:], locks


def _columns(attempts: list[tuple]) -> list[list]:
    return [[a[i] for a in attempts] for i in range(3)]


class Lockouts(StatefulProcessor):
    """Reports a user's locks as they begin, change through late attempts, and end.

    Attempts that the watermark has passed are final: they are folded into the failures in a row and
    the last lock.  Later ones are kept, since an attempt may still arrive between them, and are
    judged again when one does.  Each lock has a timer at its end.

    Every access to a state is a call from Python to Spark, which costs more than judging most users.
    So all that is known of a user is one value.  ``resumed`` tells that the checkpoint may be of a
    release that kept three states for a user; these are moved.
    """

    def __init__(self, resumed: bool = False):
        self.resumed = resumed

    def init(self, handle) -> None:
        self.handle = handle
        self.known = handle.getValueState("known", KNOWN)
        if self.resumed:
            self.final = handle.getValueState("final", "failures array<long>, lock array<long>, version long")
            self.waiting = handle.getListState("waiting", "time long, line long, kind string")
            self.reported = handle.getMapState("reported", "line long", "lock array<long>")

    def _recall(self) -> tuple:
        known = self.known.get()
        if known is None and self.resumed and (final := self.final.get()):
            waiting = list(self.waiting.get())
            known = (*final, [v[0] for _, v in self.reported.iterator()], *_columns(waiting))
            for state in (self.final, self.waiting, self.reported):
                state.clear()
        return known or ([], None, 0, [], [], [], [])

    def _judge(self, user: str, new: list[tuple], watermark: int) -> Iterator[Row]:
        failures, lock, version, reported, *kept = self._recall()
        lock = tuple(lock) if lock else None
        waiting = sorted([*zip(*kept), *new])
        found = {k[0]: k for k in follow(failures, lock, waiting)[1]}
        reported = {k[0]: tuple(k) for k in reported}
        for line in sorted(reported.keys() | found.keys()):
            now = found.get(line)
            over = now is not None and now[1] + LOCKED_MS <= watermark
            if now == reported.get(line) and not over:
                continue
            version += 1
            status = "withdrawn" if now is None else "ended" if over else "locked"
            yield Report(user, *(now or reported[line]), status, version)
            if now is None or over:
                reported.pop(line, None)
            else:
                if line not in reported:
                    self.handle.registerTimer(now[1] + LOCKED_MS)
                reported[line] = now
        past = [a for a in waiting if a[0] < watermark]
        failures, locks = follow(failures, lock, past)
        # a lock that has ended and been reported is over for good
        lock = locks[-1] if locks and locks[-1][1] + LOCKED_MS > watermark else None
        waiting = waiting[len(past):]
        if version or failures or waiting:
            self.known.update((failures, list(lock) if lock else None, version, [list(k) for k in reported.values()], *_columns(waiting)))
        else:
            self.known.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        yield from self._judge(key[0], [(r.time, r.line_no, r.type) for r in rows], timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._judge(key[0], [], timerValues.getCurrentWatermarkInMs())


def login_lockouts(spark: SparkSession, data_dir: str, output: str | None = None, lateness: str = "1 hour",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Users locked out for 15 minutes by three failed logins in a row within one minute, and how
    many attempts each lock refused.

    Every change of a lock is reported in ``<output>`` with a status: ``locked`` when it begins or a
    further attempt is refused, ``ended`` once the watermark has passed its end, ``withdrawn`` if a late
    attempt shows that it never began.  The result has the last report of each.  Attempts more
    than ``lateness`` behind the newest one are left out once the stream has moved on.
    """
    output = output or fresh_path(spark, "login_lockouts")
    log = parse_login(stream_table(spark, data_dir, "login_log", max_files_per_trigger), trailing_commas=True)
    attempts = accepted(log, ["user_id", "line_no", "type", "event_time"]).withColumn("time", F.unix_millis("event_time"))
    checkpoint = checkpoint_of(output, data_dir)
    processor = Lockouts(resumed=fs.exists(spark, f"{checkpoint}/metadata"))
    reports = process_keys(attempts.withWatermark("event_time", lateness), ["user_id"], processor, REPORT)
    with named_states(spark):
        query = exactly_once_files(reports, output, checkpoint, available_now=True)
    query.awaitTermination()
    last = spark.read.schema(REPORT).parquet(output).groupBy("user_id", "line_no").agg(
        F.max_by(F.struct("locked_ms", "refused", "refused_successes", "status"), "version").alias("r"))
    return last.where("r.status != 'withdrawn'").select(
        "line_no", "user_id", ms_to_timestamp("r.locked_ms").alias("locked_at"),
        ms_to_timestamp(F.col("r.locked_ms") + LOCKED_MS).alias("locked_until"), "r.refused", "r.refused_successes")
