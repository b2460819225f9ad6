"""Stream outputs that meet further input, with the old checkpoint or a new one."""

import tempfile

import pytest

from tidemark.jobs import outputs
from tidemark.jobs.chat import word_occurrence_counts
from tidemark.jobs.live import share_ranking
from tidemark.jobs.sensors import sensor_celsius_average
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sources.tables import read_table
from tidemark.testing import normalized_rows, spark_rows


@pytest.fixture()
def place():
    return tempfile.mkdtemp(prefix="tidemark-again-")


JOBS = {  # job: its table and the key of its output, if it keeps one row per key
    outputs.exactly_once_reading_files: ("sensor_readings", "seq"),
    outputs.sensor_temperature_upsert: ("sensor_readings", "sensor_id"),
    outputs.resumable_sensor_totals: ("sensor_readings", "sensor_id"),
    outputs.streaming_word_count: ("chat_messages", None),
}


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_a_second_input_is_never_skipped(spark, data_root, place, job):
    table, key = JOBS[job]
    small, large = f"{data_root}/sf0.001", f"{data_root}/sf0.01"
    first = job(spark, small, f"{place}/out").count()
    assert job(spark, small, f"{place}/out").count() == first  # resumed: nothing new
    if job is outputs.exactly_once_reading_files:
        with pytest.raises(ValueError, match="another checkpoint"):
            job(spark, large, f"{place}/out")
        return
    both = job(spark, large, f"{place}/out")
    if key is None:
        assert both.count() == first + job(spark, large, f"{place}/alone").count()
    else:
        keys = [read_table(spark, d, table).select(key) for d in (small, large)]
        assert both.count() == keys[0].union(keys[1]).distinct().count()


def test_totals_go_on_with_a_second_input(spark, data_root, place):
    whole = f"{data_root}/sf0.001"
    messages, readings = read_table(spark, whole, "chat_messages"), read_table(spark, whole, "sensor_readings")
    for i in (0, 1):
        messages.where(f"msg_id % 2 = {i}").write.parquet(f"{place}/{i}/chat_messages.parquet")
        readings.where(f"seq % 2 = {i}").write.parquet(f"{place}/{i}/sensor_readings.parquet")

    def added(job):
        job(spark, f"{place}/0", f"{place}/{job.__name__}")
        return normalized_rows(spark_rows(job(spark, f"{place}/1", f"{place}/{job.__name__}")))

    assert added(outputs.resumable_sensor_totals) == normalized_rows(spark_rows(outputs.resumable_sensor_totals(spark, whole)))
    assert added(outputs.streaming_window_average) == normalized_rows(spark_rows(sensor_celsius_average(spark, whole)))
    added(outputs.streaming_word_count)
    # the first input grows after the second one was counted
    messages.where("msg_id % 2 = 1").write.mode("append").parquet(f"{place}/0/chat_messages.parquet")
    words = outputs.streaming_word_count(spark, f"{place}/0", f"{place}/streaming_word_count").select("word", "count")
    want = word_occurrence_counts(messages.unionByName(messages.where("msg_id % 2 = 1"))).select("word", "count")
    assert normalized_rows(spark_rows(words)) == normalized_rows(spark_rows(want))


def test_a_refused_input_leaves_the_share_ranking_as_it_was(spark, data_root, place):
    small = f"{data_root}/sf0.001"
    before = normalized_rows(spark_rows(share_ranking(spark, small, f"{place}/shares")))
    with pytest.raises(ValueError, match="another checkpoint"):
        share_ranking(spark, f"{data_root}/sf0.01", f"{place}/shares")
    for query in spark.streams.active:
        query.awaitTermination()
    assert normalized_rows(spark_rows(share_ranking(spark, small, f"{place}/shares"))) == before


def test_windows_open_at_the_end_of_input_are_reported(spark, data_root, place):
    path = f"{data_root}/sf0.001"
    key = ["sensor_id", "window_start"]
    live = outputs.streaming_window_average(spark, path, f"{place}/avg")
    whole = sensor_celsius_average(spark, path)
    assert live.columns == whole.columns and live.select(*key).distinct().count() == live.count()
    # one batch holds the whole input, so no reading is late
    assert live.select(*key).exceptAll(whole.select(*key)).count() == 0
    assert live.count() == whole.count()


def test_a_table_of_windows_is_written_once_for_one_batch_of_input(spark, data_root, place):
    before = spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled")
    outputs.streaming_window_average(spark, f"{data_root}/sf0.001", f"{place}/avg")
    assert len(KeyedTable(spark, f"{place}/avg", ["query", "sensor_id", "window_start"]).versions()) == 1
    assert spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled") == before


def test_a_rerun_of_the_partition_writer_replaces_its_output(spark, data_root, place):
    path = f"{data_root}/sf0.001"
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        first = outputs.partition_writer_export(spark, path, f"file://{place}/out")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    second = outputs.partition_writer_export(spark, path, f"file://{place}/out")
    expected = read_table(spark, path, "chat_messages").count()
    assert first.count() == second.count() == second.select("msg_id").distinct().count() == expected


def test_any_interleaving_of_two_streams_gives_the_same_rows(spark, data_root, place):
    import os

    import pyarrow.parquet as pq

    from tidemark.jobs import chat, live, sensors

    path = f"{data_root}/sf0.001"
    for name, job, whole, tables in (
            ("gate", live.gated_readings_stream, sensors.gated_readings, ["sensor_readings", "sensor_switches"]),
            ("rules", live.keyword_rule_filter_stream, chat.keyword_rule_filter, ["chat_messages", "keyword_rules"])):
        land = f"{place}/{name}"
        os.makedirs(land)
        rows = [read_table(spark, path, t).toArrow() for t in tables]
        for part, (which, half) in enumerate([(0, 1), (1, 1), (1, 0), (0, 0)]):  # the later half of the data rows first
            middle = rows[which].num_rows // 2
            half_rows = rows[which].slice(middle) if half else rows[which].slice(0, middle)
            pq.write_table(half_rows, f"{land}/{tables[which]}-{part:04d}.parquet")
            if part:
                got = job(spark, land, f"{place}/{name}-out")
        assert normalized_rows(spark_rows(got)) == normalized_rows(spark_rows(whole(spark, path)))
