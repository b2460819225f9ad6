"""Jobs with written outputs: late rows, stops, failed batches, and outputs that are read on their own."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.jobs import archive, lateness, outputs, records, visits
from tidemark.sources.tables import SCHEMAS
from tidemark.testing import compare


def folder():
    return tempfile.mkdtemp(prefix="tidemark-live-")


def land(source, target, table, part, parts):
    """The given part of a table as a file of its own, as if it had just arrived."""
    rows = pq.read_table(f"{source}/{table}.parquet")
    size = -(-len(rows) // parts)
    path = f"{target}/{table}-{part:03d}.parquet"
    pq.write_table(rows.slice(part * size, size), path)
    os.utime(path, (1_700_000_000 + part, 1_700_000_000 + part))


def test_manifest_equals_the_archive_after_every_stop(spark, data_root):
    source, live, out = f"{data_root}/sf0.001", folder(), f"{folder()}/archive"
    for part in range(3):
        land(source, live, "login_log", part, 3)
        manifest = archive.daily_login_archive(spark, live, out, max_files_per_trigger=1)
        counted = archive.read_archive(spark, out).groupBy("day").agg(
            F.count("*"), F.count(F.when(F.col("type") == "fail", 1)), F.countDistinct("user_id"))
        assert sorted(map(tuple, manifest.collect())) == sorted(map(tuple, counted.collect()))
    assert compare(manifest, archive.DAILY_LOGIN_ARCHIVE_SQL, source) is None


def test_a_failed_batch_leaves_nothing_visible(spark, data_root, monkeypatch):
    source, live, out = f"{data_root}/sf0.001", folder(), f"{folder()}/archive"
    land(source, live, "login_log", 0, 2)
    before = sorted(map(tuple, archive.daily_login_archive(spark, live, out).collect()))
    land(source, live, "login_log", 1, 2)

    def fail(rows):
        raise RuntimeError("made to fail")

    with monkeypatch.context() as patched:
        patched.setattr(archive, "summarize_days", fail)  # by then the lines are written
        with pytest.raises(Exception, match="made to fail"):
            archive.daily_login_archive(spark, live, out)
    assert sorted(map(tuple, archive.read_manifest(spark, out).collect())) == before
    assert archive.read_archive(spark, out).count() == sum(r[1] for r in before)
    assert compare(archive.daily_login_archive(spark, live, out), archive.DAILY_LOGIN_ARCHIVE_SQL, source) is None


def write_live(spark, target, table, part, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).toPandas().to_parquet(f"{target}/{table}-{part}.parquet", coerce_timestamps="us")


def seen(df):
    return sorted((r.user_id, r.s, r.e, r.logins, r.failed_logins, r.actions, r.pays, r.messages)
                  for r in df.withColumn("s", F.unix_millis("visit_start")).withColumn("e", F.unix_millis("visit_end")).collect())


def test_a_late_event_joins_two_visits(spark):
    live, out, minute = folder(), f"{folder()}/visits", 60_000
    # made-up events; the login is at 00:00:00 of the first day of 1970
    write_live(spark, live, "login_log", 0, [(1, "u,192.0.2.1,fail,1970-01-01 00:00:00"), (2, "broken")])
    write_live(spark, live, "user_actions", 0, [(1, "u", 10 * minute, "pay"), (1, "u", 10 * minute, "pay"), (2, None, 0, "pay")])
    write_live(spark, live, "chat_messages", 0, [(1, 30 * minute, "u", None, None)])
    assert seen(visits.user_visits(spark, live, out)) == [("u", 0, 10 * minute, 1, 1, 1, 1, 0), ("u", 30 * minute, 30 * minute, 0, 0, 0, 0, 1)]
    write_live(spark, live, "user_actions", 1, [(3, "u", 20 * minute, "cart")])
    assert seen(visits.user_visits(spark, live, out)) == [("u", 0, 30 * minute, 1, 1, 2, 1, 1)]
    write_live(spark, live, "chat_messages", 1, [(2, 40 * minute + 1, "u", "", None)])
    assert seen(visits.user_visits(spark, live, out))[1:] == [("u", 40 * minute + 1, 40 * minute + 1, 0, 0, 0, 0, 1)]


def test_visits_do_not_depend_on_batches(spark, data_root):
    source, live, out = f"{data_root}/sf0.001", folder(), f"{folder()}/visits"
    for part in range(3):
        for table in ("login_log", "user_actions", "chat_messages"):
            land(source, live, table, part, 3)
        got = visits.user_visits(spark, live, out, max_files_per_trigger=1)
    assert spark.read.schema(visits.VISIT).parquet(out).count() > 0
    assert compare(got, visits.USER_VISITS_SQL, source) is None


def test_audit_finds_changed_and_missing_totals(spark, data_root):
    source, live, out = f"{data_root}/sf0.001", folder(), f"{folder()}/totals"
    for part in range(2):
        land(source, live, "sensor_readings", part, 2)
        audit = outputs.sensor_totals_audit(spark, live, out)
    assert compare(audit, outputs.SENSOR_TOTALS_AUDIT_SQL, source) is None
    held = audit.drop("agrees").persist()
    changed, missing, *_ = [r.sensor_id for r in held.where("readings > 0").orderBy("sensor_id").take(2)]
    published = held.where(F.col("sensor_id") != missing).withColumn(
        "temperature_sum", F.when(F.col("sensor_id") == changed, F.col("temperature_sum") + 1).otherwise(F.col("temperature_sum")))
    wrong = outputs.compare_totals(held, published).where("NOT agrees").collect()
    assert {r.sensor_id for r in wrong} == {changed, missing}
    extra = outputs.compare_totals(held.where(F.col("sensor_id") != missing), held).where("NOT agrees").collect()
    assert [(r.sensor_id, r.rows) for r in extra] == [(missing, None)]
    held.unpersist()


def test_empty_streams_give_empty_tables(spark):
    live = folder()
    for table in ("login_log", "user_actions", "chat_messages", "sensor_readings"):
        pq.write_table(spark.createDataFrame([], SCHEMAS[table]).toArrow(), f"{live}/{table}.parquet")
    for job in (archive.daily_login_archive, visits.user_visits, outputs.sensor_totals_audit):
        assert job(spark, live).collect() == []


def test_late_and_on_time_readings_have_outputs_of_their_own(spark, data_root):
    source, out = f"{data_root}/sf0.001", f"{folder()}/redirect"
    lateness.late_reading_redirect(spark, source, out)
    judged = lateness.judged_readings(spark, source).persist()
    for late in (True, False):
        got = lateness.redirected_readings(spark, out, late)
        expected = judged.where(F.col("is_late") == late).drop("is_late")
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect())) != []
    judged.unpersist()


def test_selected_shares_are_appended_as_lines_arrive(spark, data_root):
    source, live, out = f"{data_root}/sf0.001", folder(), f"{folder()}/selected"
    sizes = []
    for part in range(2):
        land(source, live, "share_lines", part, 2)
        got = records.share_select_where(spark, live, output=out)
        sizes.append(got.count())
    assert 0 < sizes[0] < sizes[1]
    assert compare(got, records.SHARE_SELECT_WHERE_SQL, source) is None
