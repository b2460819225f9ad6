"""Streaming jobs stopped and resumed from their checkpoint give the same
result as one uninterrupted run, without loss or duplicates."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.jobs import outputs
from tidemark.jobs.chat import word_occurrence_counts
from tidemark.sources.tables import read_table
from tidemark.testing import normalized_rows, spark_rows


def _land(df, folder, name, part):
    """Write one part of a table into a landing folder as ``<name>-<part>.parquet``."""
    import pyarrow.parquet as pq

    pq.write_table(df.toArrow(), f"{folder}/{name}-{part:04d}.parquet")


def _split(spark, data_root, name, order, parts=3):
    df = read_table(spark, f"{data_root}/sf0.001", name)
    n = df.count()
    edges = [n * i // parts for i in range(parts + 1)]
    order = [order] if isinstance(order, str) else order
    numbered = df.withColumn("_i", F.row_number().over(Window.orderBy(*order)) - 1)
    return df, [numbered.where((F.col("_i") >= edges[i]) & (F.col("_i") < edges[i + 1])).drop("_i")
                for i in range(parts)]


@pytest.fixture()
def place():
    return tempfile.mkdtemp(prefix="tidemark-stream-")


def _same(a, b):
    return normalized_rows(spark_rows(a)) == normalized_rows(spark_rows(b))


def test_exactly_once_files_resume(spark, data_root, place):
    whole, parts = _split(spark, data_root, "sensor_readings", "seq")
    land, out, ck = f"{place}/in", f"{place}/out", f"{place}/ck"
    import os
    os.makedirs(land)
    _land(parts[0], land, "sensor_readings", 0)
    outputs.exactly_once_reading_files(spark, land, out, ck)
    _land(parts[1], land, "sensor_readings", 1)
    _land(parts[2], land, "sensor_readings", 2)
    outputs.exactly_once_reading_files(spark, land, out, ck)
    result = outputs.exactly_once_reading_files(spark, land, out, ck)
    assert result.count() == whole.count() == result.select("seq").distinct().count()
    assert _same(result.select("seq", "sensor_id", "ts_ms", "temperature"),
                 whole.select("seq", "sensor_id", "ts_ms", "temperature"))


def test_upsert_and_totals_resume(spark, data_root, place):
    import os
    whole, parts = _split(spark, data_root, "sensor_readings", "received_at")
    land = f"{place}/in"
    os.makedirs(land)
    _land(parts[0], land, "sensor_readings", 0)
    up = dict(table_path=f"{place}/latest", checkpoint=f"{place}/ck1")
    tot = dict(table_path=f"{place}/totals", checkpoint=f"{place}/ck2")
    outputs.sensor_temperature_upsert(spark, land, **up)
    outputs.resumable_sensor_totals(spark, land, **tot)
    _land(parts[2], land, "sensor_readings", 2)
    _land(parts[1], land, "sensor_readings", 1)
    latest = outputs.sensor_temperature_upsert(spark, land, **up)
    totals = outputs.resumable_sensor_totals(spark, land, **tot)
    once_dir = f"{place}/once"
    os.makedirs(once_dir)
    _land(whole, once_dir, "sensor_readings", 0)
    assert _same(latest, outputs.sensor_temperature_upsert(spark, once_dir))
    assert _same(totals, outputs.resumable_sensor_totals(spark, once_dir))
    assert totals.agg(F.sum("rows")).first()[0] == whole.count()


def test_running_word_count_resumes_in_order(spark, data_root, place):
    import os
    whole, parts = _split(spark, data_root, "chat_messages", "msg_id")
    land, out, ck = f"{place}/in", f"{place}/out", f"{place}/ck"
    os.makedirs(land)
    _land(parts[0], land, "chat_messages", 0)
    outputs.streaming_word_count(spark, land, out, ck)
    _land(parts[1], land, "chat_messages", 1)
    outputs.streaming_word_count(spark, land, out, ck)
    _land(parts[2], land, "chat_messages", 2)
    streamed = outputs.streaming_word_count(spark, land, out, ck)
    assert _same(streamed, word_occurrence_counts(whole))


def test_rule_filter_stream_applies_new_rules_without_restart(spark, data_root, place):
    import os

    from tidemark.jobs.chat import keyword_filter
    from tidemark.sources.tables import SCHEMAS
    from tidemark.streaming.rules import start_keyword_filter

    msgs = read_table(spark, f"{data_root}/sf0.001", "chat_messages")
    rules = read_table(spark, f"{data_root}/sf0.001", "keyword_rules")
    cut = msgs.approxQuantile("ts_ms", [0.5], 0.0)[0]
    land, rules_dir = f"{place}/in", f"{place}/rules"
    os.makedirs(land)
    os.makedirs(rules_dir)
    _land(msgs.where(F.col("ts_ms") < cut), land, "chat_messages", 0)
    _land(rules.where(F.col("ts_ms") < cut), rules_dir, "keyword_rules", 0)

    def load():
        return spark.read.schema(SCHEMAS["keyword_rules"]).parquet(rules_dir)

    stream = (spark.readStream.schema(SCHEMAS["chat_messages"])
              .option("pathGlobFilter", "chat_messages-*.parquet").parquet(land))
    q, out = start_keyword_filter(spark, stream, load, f"{place}/out", f"{place}/ck", available_now=True)
    q.awaitTermination()
    _land(rules.where(F.col("ts_ms") >= cut), rules_dir, "keyword_rules", 1)
    _land(msgs.where(F.col("ts_ms") >= cut), land, "chat_messages", 1)
    stream = (spark.readStream.schema(SCHEMAS["chat_messages"])
              .option("pathGlobFilter", "chat_messages-*.parquet").parquet(land))
    q, out = start_keyword_filter(spark, stream, load, f"{place}/out", f"{place}/ck", available_now=True)
    q.awaitTermination()
    assert _same(out.read(), keyword_filter(msgs, rules))


def test_keyed_state_counter_matches_batch_counts(spark, data_root, place):
    import os

    from tidemark.operators.running import running_count
    from tidemark.sources.tables import SCHEMAS
    from tidemark.streaming.counter import running_counter_stream

    whole, parts = _split(spark, data_root, "user_actions", ["ts_ms", "event_id"])
    land = f"{place}/in"
    os.makedirs(land)
    for i, p in enumerate(parts):
        _land(p, land, "user_actions", i)
    stream = (spark.readStream.schema(SCHEMAS["user_actions"]).option("maxFilesPerTrigger", 1)
              .parquet(land).where(F.col("user_id").isNotNull()))
    counted = running_counter_stream(stream, "user_id", ["ts_ms", "event_id"], ["event_id", "user_id"])
    q = (counted.writeStream.format("parquet").option("checkpointLocation", f"{place}/ck")
         .trigger(availableNow=True).start(f"{place}/out"))
    q.awaitTermination()
    got = spark.read.parquet(f"{place}/out")
    want = running_count(whole.where(F.col("user_id").isNotNull()), ["user_id"], ["ts_ms", "event_id"])
    assert _same(got.select("event_id", "user_id", "count"), want.select("event_id", "user_id", "count"))


def test_cold_readings_main_and_alert_outputs(spark, data_root, place):
    from tidemark.jobs.sensors import write_cold_reading_outputs

    main, side = write_cold_reading_outputs(spark, f"{data_root}/sf0.001", f"{place}/main", f"{place}/alerts")
    readings = read_table(spark, f"{data_root}/sf0.001", "sensor_readings")
    assert spark.read.parquet(main).count() == readings.count()
    assert spark.read.parquet(side).count() == readings.where(F.col("temperature") < 32).count()


def test_gate_on_streams_matches_batch_gate(spark, data_root, place):
    import os

    from tidemark.operators.control import timed_gate
    from tidemark.sources.tables import SCHEMAS
    from tidemark.streaming.gate import gated_stream

    readings = read_table(spark, f"{data_root}/sf0.01", "sensor_readings")
    switches = read_table(spark, f"{data_root}/sf0.01", "sensor_switches")
    cuts = readings.approxQuantile("ts_ms", [0.33, 0.66], 0.0)
    bounds = [None, *cuts, None]
    rd, sw = f"{place}/readings", f"{place}/switches"
    os.makedirs(rd)
    os.makedirs(sw)
    for i in range(3):
        lo, hi = bounds[i], bounds[i + 1]

        def part(df, col):
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col(col) >= lo)
            if hi is not None:
                cond = cond & (F.col(col) < hi)
            return df.where(cond)

        _land(part(readings, "ts_ms"), rd, "sensor_readings", i)
        _land(part(switches, "issued_ms"), sw, "sensor_switches", i)
    r_stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).option("maxFilesPerTrigger", 1).parquet(rd)
    s_stream = spark.readStream.schema(SCHEMAS["sensor_switches"]).option("maxFilesPerTrigger", 1).parquet(sw)
    out = gated_stream(r_stream, s_stream, "sensor_id", "ts_ms", "issued_ms", "duration_ms",
                       ["seq", "sensor_id", "ts_ms", "temperature"], lateness_ms=10**12)
    q = (out.writeStream.format("parquet").option("checkpointLocation", f"{place}/ck")
         .trigger(availableNow=True).start(f"{place}/out"))
    q.awaitTermination()
    got = spark.read.parquet(f"{place}/out")
    want = timed_gate(readings, switches, "sensor_id", "ts_ms", "issued_ms", "duration_ms")
    assert got.count() > 0
    assert _same(got.select("seq", "sensor_id", "ts_ms", "temperature"),
                 want.select("seq", "sensor_id", "ts_ms", "temperature"))


def test_failed_logins_on_a_stream_match_batch(spark, data_root, place):
    import os

    from tidemark.jobs.logins import EVENT_COLUMNS, detect_failed_logins, parsed_log
    from tidemark.operators.parse import accepted
    from tidemark.streaming.patterns import strict_sequence_stream

    events = accepted(parsed_log(spark, f"{data_root}/sf0.01"), EVENT_COLUMNS).withColumn(
        "t_ms", F.unix_millis("event_time"))
    cuts = events.approxQuantile("t_ms", [0.33, 0.66], 0.0)
    bounds = [None, *cuts, None]
    land = f"{place}/in"
    os.makedirs(land)
    for i in range(3):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("t_ms") >= bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col("t_ms") < bounds[i + 1])
        _land(events.where(cond).drop("event_time"), land, "login_events", i)
    schema = "line_no bigint, user_id string, ip string, type string, t_ms bigint"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(land)
    fail = F.col("type") == "fail"
    out = strict_sequence_stream(stream, "user_id", ["t_ms", "line_no"], [fail] * 3,
                                 ["line_no", "t_ms", "ip"], within=("t_ms", 60_000))
    q = (out.writeStream.format("parquet").option("checkpointLocation", f"{place}/ck")
         .trigger(availableNow=True).start(f"{place}/out"))
    q.awaitTermination()
    got = spark.read.parquet(f"{place}/out").select("user_id", "s0_line_no", "s2_line_no", "s2_ip")
    want = detect_failed_logins(parsed_log(spark, f"{data_root}/sf0.01")).select(
        "user_id", "first_line_no", "third_line_no", "third_ip")
    assert want.count() > 0
    assert _same(got, want)


def test_sql_on_a_streaming_view_appends_rows(spark, data_root, place):
    import os

    from tidemark.jobs.records import share_select_where
    from tidemark.operators.parse import accepted, parse_shares
    from tidemark.sources.tables import SCHEMAS

    lines = read_table(spark, f"{data_root}/sf0.001", "share_lines")
    land = f"{place}/in"
    os.makedirs(land)
    _land(lines, land, "share_lines", 0)
    stream = spark.readStream.schema(SCHEMAS["share_lines"]).parquet(land)
    accepted(parse_shares(stream), ["line_no", "id", "total", "per"]).createOrReplaceTempView("shares_live")
    selected = spark.sql("SELECT line_no, id, total FROM shares_live WHERE id = 'shr000000'")
    q = (selected.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", f"{place}/ck").trigger(availableNow=True).start(f"{place}/out"))
    q.awaitTermination()
    assert _same(spark.read.parquet(f"{place}/out"), share_select_where(spark, f"{data_root}/sf0.001"))


def test_running_max_on_a_stream_matches_batch(spark, data_root, place):
    import os

    from tidemark.operators.running import running_extreme
    from tidemark.sources.tables import SCHEMAS
    from tidemark.streaming.counter import running_aggregate_stream

    whole, parts = _split(spark, data_root, "sensor_readings", ["received_at", "seq"])
    land = f"{place}/in"
    os.makedirs(land)
    for i, p in enumerate(parts):
        _land(p, land, "sensor_readings", i)
    stream = (spark.readStream.schema(SCHEMAS["sensor_readings"]).option("maxFilesPerTrigger", 1)
              .parquet(land).where(F.col("temperature").isNotNull()))
    out = running_aggregate_stream(stream, "sensor_id", ["received_at", "seq"], ["seq", "sensor_id"],
                                   "temperature", "max", "max_temperature")
    q = (out.writeStream.format("parquet").option("checkpointLocation", f"{place}/ck")
         .trigger(availableNow=True).start(f"{place}/out"))
    q.awaitTermination()
    want = running_extreme(whole.where(F.col("temperature").isNotNull()), ["sensor_id"],
                           ["received_at", "seq"], "temperature", "max", "max_temperature")
    assert _same(spark.read.parquet(f"{place}/out"), want.select("seq", "sensor_id", "max_temperature"))


def test_browse_then_click_on_a_stream_matches_batch(spark, data_root, place):
    import os

    from tidemark.jobs.actions import browse_then_click
    from tidemark.sources.tables import SCHEMAS
    from tidemark.streaming.patterns import first_following_stream

    whole, parts = _split(spark, data_root, "user_actions", ["ts_ms", "event_id"])
    land = f"{place}/in"
    os.makedirs(land)
    for i, p in enumerate(parts):
        _land(p, land, "user_actions", i)
    stream = (spark.readStream.schema(SCHEMAS["user_actions"]).option("maxFilesPerTrigger", 1)
              .parquet(land).where(F.col("user_id").isNotNull()))
    out = first_following_stream(stream, "user_id", ["ts_ms", "event_id"], F.col("action") == "browse",
                                 F.col("action") == "click", ["event_id", "ts_ms"])
    q = (out.writeStream.format("parquet").option("checkpointLocation", f"{place}/ck")
         .trigger(availableNow=True).start(f"{place}/out"))
    q.awaitTermination()
    got = spark.read.parquet(f"{place}/out").select("user_id", "event_id", "then_event_id", "ts_ms", "then_ts_ms")
    want = browse_then_click(spark, f"{data_root}/sf0.001")
    assert want.count() > 0
    assert _same(got, want)


def _action_stream(spark, data_root, place):
    import os

    from tidemark.sources.tables import SCHEMAS

    whole, parts = _split(spark, data_root, "user_actions", ["ts_ms", "event_id"])
    land = f"{place}/in"
    os.makedirs(land)
    for i, p in enumerate(parts):
        _land(p, land, "user_actions", i)
    return (spark.readStream.schema(SCHEMAS["user_actions"]).option("maxFilesPerTrigger", 1)
            .parquet(land).where(F.col("user_id").isNotNull()))


def _run(out, place, name):
    q = (out.writeStream.format("parquet").option("checkpointLocation", f"{place}/ck-{name}")
         .trigger(availableNow=True).start(f"{place}/out-{name}"))
    q.awaitTermination()
    return out.sparkSession.read.parquet(f"{place}/out-{name}")


def test_repeats_and_optional_on_a_stream_match_batch(spark, data_root, place):
    from tidemark.jobs.actions import browse_repeats, optional_cart_then_pay
    from tidemark.streaming.patterns import optional_previous_stream, repeats_stream

    stream = _action_stream(spark, data_root, place)
    runs = _run(repeats_stream(stream, "user_id", ["ts_ms", "event_id"], F.col("action") == "browse",
                               2, 4, ["event_id"]), place, "runs")
    assert _same(runs.select("user_id", "first_event_id", "length", "last_event_id"),
                 browse_repeats(spark, f"{data_root}/sf0.001"))
    pairs = _run(optional_previous_stream(stream, "user_id", ["ts_ms", "event_id"],
                                          F.col("action") == "pay", F.col("action") == "cart",
                                          ["event_id"]), place, "pairs")
    assert _same(pairs.select("user_id", "opt_event_id", "main_event_id"),
                 optional_cart_then_pay(spark, f"{data_root}/sf0.001"))


def test_user_logic_keeps_state_and_is_called_by_its_timer(spark, place):
    import os

    import pandas as pd

    from tidemark.sources.tables import SCHEMAS
    from tidemark.streaming.counter import keyed_process

    os.makedirs(f"{place}/in")
    landed = set()
    # made-up actions: one user goes quiet, another one moves the time on
    for i, rows in enumerate([[(1, "quiet", 500, "click"), (2, "quiet", 1_000, "click")], [(3, "quiet", 2_000, "click")],
                              [(4, "later", 60_000, "click")]]):
        _land(spark.createDataFrame(rows, SCHEMAS["user_actions"]), f"{place}/in", "user_actions", i)
        for name in set(os.listdir(f"{place}/in")) - landed:
            os.utime(f"{place}/in/{name}", (1_700_000_000 + i, 1_700_000_000 + i))  # files are read from the oldest on
            landed.add(name)

    def count(key, rows, state):
        state.update(((state.get[0] if state.exists else 0) + len(rows),))
        state.setTimeoutTimestamp(int(rows["ts_ms"].max()) + 10_000)

    def report(key, state):
        seen, = state.get
        state.remove()
        return pd.DataFrame({"user_id": [key[0]], "actions": [seen]})

    stream = (spark.readStream.schema(SCHEMAS["user_actions"]).option("maxFilesPerTrigger", 1).parquet(f"{place}/in")
              .withColumn("at", F.timestamp_millis("ts_ms")).withWatermark("at", "1 second"))
    quiet = keyed_process(stream, ["user_id"], count, report, "user_id string, actions long", "seen long")
    (quiet.writeStream.format("parquet").option("checkpointLocation", f"{place}/ck").trigger(availableNow=True)
     .start(f"{place}/out").awaitTermination())
    assert [tuple(r) for r in spark.read.parquet(f"{place}/out").collect()] == [("quiet", 3)]
