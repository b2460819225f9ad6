"""Every job with reference SQL gives the same rows as that SQL in DuckDB."""

import pytest

from tidemark.jobs import actions, alerts, archive, chat, lateness, live, logins, outputs, records, sensors, trends, visits
from tidemark.plans.scan import ROWS_PER_BUCKET_CONF
from tidemark.testing import compare

JOBS, seen = [], set()
for module in (sensors, lateness, actions, chat, logins, records, outputs, live, alerts, trends, archive, visits):
    for attr in dir(module):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[:-4].lower()
            fn = getattr(module, name, None)
            if fn is None and name == "streaming_word_count":
                fn = outputs.streaming_word_count
            if callable(fn) and name not in seen:  # modules import some of each other's SQL
                seen.add(name)
                JOBS.append((name, fn, getattr(module, attr)))
JOBS += [("gated_readings_stream", live.gated_readings_stream, sensors.GATED_READINGS_SQL),
         ("keyword_rule_filter_stream", live.keyword_rule_filter_stream, chat.KEYWORD_RULE_FILTER_SQL)]


@pytest.mark.parametrize("name,fn,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, data_root, name, fn, sql):
    data_dir = f"{data_root}/sf0.01"
    assert compare(fn(spark, data_dir), sql, data_dir) is None


SCANNED = ["hottest_reading_so_far", "count_window_sum", "sliding_count_window_sum", "session_sum",
           "late_window_updates", "punctuated_watermark", "browse_then_click", "browse_repeats",
           "failed_login_alerts", "share_total_changelog", "gated_readings", "student_nested_reduce",
           "tuple_field_reduce", "keyword_rule_filter", "streaming_word_count", "user_session_activity",
           "sensor_silence_gaps", "daily_purchase_funnel", "share_ranking", "late_reading_side_output",
           "freezing_alarms", "corrected_sensor_averages", "purchase_paths", "trending_words",
           "largest_warming_so_far"]


@pytest.mark.parametrize("name,fn,sql", [j for j in JOBS if j[0] in SCANNED],
                         ids=[j[0] for j in JOBS if j[0] in SCANNED])
def test_scans_split_into_buckets_match_sql(spark, data_root, name, fn, sql):
    data_dir = f"{data_root}/sf0.001"
    spark.conf.set(ROWS_PER_BUCKET_CONF, "300")
    try:
        assert compare(fn(spark, data_dir), sql, data_dir) is None
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
