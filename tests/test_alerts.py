"""Reports from live streams: expected rows worked out by hand, with the input in one batch or several."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from tidemark.jobs.alerts import corrected_sensor_averages, freezing_alarms, unpaid_carts
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sources.tables import SCHEMAS

HOUR = 3_600_000


@pytest.fixture(params=[1, 3, 100], ids=["each row", "three rows", "one batch"])
def landed(request, spark):
    """Write made-up readings ``(sensor_id, ts_ms, temperature)``, in order of arrival, as files of some rows each."""

    def land(readings):
        import pyarrow as pa
        import pyarrow.parquet as pq

        folder = tempfile.mkdtemp(prefix="tidemark-alerts-")
        start = datetime(2024, 1, 1, tzinfo=timezone.utc)
        rows = [{"seq": i, "sensor_id": s, "ts_ms": t, "temperature": f, "received_at": start + timedelta(seconds=i)}
                for i, (s, t, f) in enumerate(readings)]
        schema = pa.schema([("seq", pa.int64()), ("sensor_id", pa.string()), ("ts_ms", pa.int64()), ("temperature", pa.float64()),
                            ("received_at", pa.timestamp("us", "UTC"))])
        for n, i in enumerate(range(0, len(rows), request.param)):
            path = f"{folder}/sensor_readings-{n:03d}.parquet"
            pq.write_table(pa.Table.from_pylist(rows[i:i + request.param], schema), path)
            os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))  # files are read from the oldest on
        return folder

    return land


def test_alarms_are_raised_at_the_third_cold_reading_and_cleared_by_a_warmer_one(spark, landed):
    a = [31.0, 30.0, 33.0, 31.0, None, 30.0, 29.0, 28.0, 32.0]
    readings = [("a", 0, t) for t in a] + [("b", 0, t) for t in (10.0, -999.0, 20.0)]
    got = freezing_alarms(spark, landed(readings), max_files_per_trigger=1)
    assert sorted(map(tuple, got.collect())) == [("a", 3, 6, 8, 4, 28.0), ("b", 9, 11, None, 3, -999.0)]


def test_late_readings_correct_the_published_average(spark, landed):
    readings = [("a", 0, 32.0), ("a", 1, 50.0), ("b", HOUR + 4_999, None), ("a", 2, 32.0),  # the hour is still open
                ("b", HOUR + 5_000, None), ("a", 3, 86.0), ("a", HOUR, 41.0)]
    folder = landed(readings)
    out = tempfile.mkdtemp(prefix="tidemark-alerts-")
    got = corrected_sensor_averages(spark, folder, out, max_files_per_trigger=1).selectExpr(
        "sensor_id", "unix_millis(window_start)", "on_time_readings", "round(published_celsius, 6)", "late_readings",
        "round(corrected_celsius, 6)").collect()
    assert sorted(map(tuple, got)) == [("a", 0, 3, 3.333333, 1, 10.0), ("a", HOUR, 1, 5.0, 0, 5.0)]
    closed = corrected_sensor_averages(spark, folder, out, closed_only=True, max_files_per_trigger=1)
    assert [r.on_time_readings for r in closed.collect()] == [3]
    published = KeyedTable(spark, f"{out}/published", ["sensor_id", "window_start"])
    assert published.read().collect() == closed.collect()
    # closed hours are taken from there, not averaged again
    assert set(closed.inputFiles()) == set(published.read().inputFiles())


def test_odd_readings_count_whether_their_hour_is_closed_or_open(spark, landed):
    readings = [(None, 0, 32.0), ("a", None, 50.0), ("a", 1, None), (None, 2, 50.0), ("b", HOUR + 5_000, 41.0), ("b", HOUR + 5_000, 41.0),
                (None, HOUR, 32.0), ("a", None, None)]
    got = corrected_sensor_averages(spark, landed(readings), max_files_per_trigger=1)
    assert {(r.sensor_id, r.window_start and r.window_start.timestamp(), r.on_time_readings, r.late_readings, round(r.corrected_celsius, 6))
            for r in got.collect()} == {(None, 0, 2, 0, 5.0), ("a", None, 1, 0, 10.0), ("b", 3600, 2, 0, 5.0), (None, 3600, 1, 0, 0.0)}
    assert got.count() == 4


def test_an_average_is_published_when_its_hour_closes_and_again_when_corrected(spark, landed, monkeypatch):
    seen, upsert = [], KeyedTable.upsert

    def watched(table, updates, **options):
        seen.extend((r.sensor_id, r.on_time_readings, r.late_readings) for r in updates.collect())
        return upsert(table, updates, **options)

    monkeypatch.setattr(KeyedTable, "upsert", watched)
    folder = landed([("a", 0, 32.0), ("a", 1, 50.0), ("b", HOUR + 5_000, 32.0), ("b", HOUR + 5_001, 32.0), ("b", HOUR + 5_002, 32.0),
                     ("b", HOUR + 5_003, 32.0), ("a", 3, 86.0)])
    corrected_sensor_averages(spark, folder, max_files_per_trigger=1)
    assert seen == ([("a", 2, 1)] if len(os.listdir(folder)) == 1 else [("a", 2, 0), ("a", 2, 1)])


def test_carts_are_paid_up_to_the_last_millisecond(spark):
    minutes = 60_000
    rows = [(1, "in time", 0, "cart"), (2, "in time", 30 * minutes, "pay"), (3, "too late", 0, "cart"),
            (4, "too late", 30 * minutes + 1, "pay"), (5, "before", 10, "cart"), (6, "before", 9, "pay"),
            (7, "twice", 5, "cart"), (7, "twice", 5, "cart"), (8, None, 0, "cart"), (9, "both", 1, "cart"), (10, "both", 2, "cart"),
            (11, "both", 2, "pay"), (12, "negative", -1, "cart"), (13, "negative", 30 * minutes - 1, "pay")]
    got = unpaid_carts(spark.createDataFrame(rows, SCHEMAS["user_actions"])).collect()
    assert sorted(map(tuple, got)) == [(3, "too late", 0, 30 * minutes), (5, "before", 10, 30 * minutes + 10), (7, "twice", 5, 30 * minutes + 5)]
