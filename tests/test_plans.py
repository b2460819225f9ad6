"""Physical plans: native jobs stay in the JVM, and order-dependent jobs do not
put a whole table into a single-partition window once the input spans buckets."""

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import actions, alerts, chat, lateness, logins, records, sensors
from tidemark.plans.scan import BUCKET, ROWS_PER_BUCKET_CONF, WHOLE, Agg, order_input, prefix_scan
from tidemark.testing import normalized_rows, spark_rows

NATIVE = [sensors.sensor_celsius_average, sensors.hottest_reading_so_far, sensors.count_window_sum,
          sensors.sliding_count_window_sum, sensors.gated_readings, sensors.session_sum,
          lateness.judged_readings, lateness.late_window_updates, lateness.punctuated_watermark,
          actions.click_browse_interval_join, actions.browse_then_click, actions.browse_repeats,
          chat.keyword_rule_filter, chat.term_marking, chat.tag_split_lateral, logins.failed_login_alerts,
          records.share_total_changelog, records.student_nested_reduce, records.person_csv_query]
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDTF", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_jobs_have_no_python_nodes(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("job", [lateness.judged_readings, lateness.punctuated_watermark,
                                 sensors.hottest_reading_so_far],
                         ids=["judged_readings", "punctuated_watermark", "hottest_reading_so_far"])
def test_bucketed_scans_partition_windows_by_bucket(spark, data_root, job):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "500")
    try:
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_tm_bucket" in line for line in windows)
    for line in plan.splitlines():
        if "Exchange SinglePartition" in line:
            # only the per-bucket totals (one row per bucket) are gathered in one place
            below = plan[plan.index(line):]
            assert "HashAggregate(keys=[_tm_bucket" in below or "SortAggregate(key=[_tm_bucket" in below


def test_buckets_are_even_with_outliers_and_nulls(spark):
    from tidemark.plans.scan import BUCKET, order_input

    df = spark.range(20_000).selectExpr("CASE WHEN id = 7 THEN 9000000000000 WHEN id = 8 THEN NULL ELSE id END AS t")
    sizes = [r["count"] for r in order_input(df, ["t"], rows_per=1000).df.groupBy(BUCKET).count().collect()]
    assert 15 <= len(sizes) <= 20 and max(sizes) < 2500 and sum(sizes) == 20_000


def test_hourly_summary_combines_before_its_first_shuffle(spark, data_root):
    plan = _plan(sensors.hourly_sensor_summary(spark, f"{data_root}/sf0.001"))
    first = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "HashAggregate(keys=[sensor_id" in first and "REPARTITION" not in plan


@pytest.mark.parametrize("job", [sensors.sliding_window_counts, sensors.hourly_sensor_summary, alerts.corrected_sensor_averages],
                         ids=["sliding_window_counts", "hourly_sensor_summary", "corrected_sensor_averages"])
def test_tasks_do_not_grow_with_the_input(spark, data_root, job):
    whole = normalized_rows(spark_rows(job(spark, f"{data_root}/sf0.001")))
    spark.conf.set(ROWS_PER_BUCKET_CONF, "20")
    try:
        dealt = job(spark, f"{data_root}/sf0.001")
        assert dealt.rdd.getNumPartitions() >= len(whole) / 20 > 8
        assert normalized_rows(spark_rows(dealt)) == whole
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)


def test_only_totals_of_buckets_are_dealt_beside_the_rows_of_a_global_scan(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(12)], "seq long, v long")
    inp = order_input(df, ["seq"], rows_per=3)
    assert inp.buckets > 1
    got = prefix_scan(inp, [], [Agg("most", "max", F.col("v"))])
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Repartition") == 1
    assert [r.most for r in got.orderBy("seq").collect()] == [0, 1, 2, 3, 4, 5, 6, 6, 6, 6, 6, 6]


def test_keys_are_counted_once_to_find_the_large_ones(spark):
    df = spark.createDataFrame([(None if i % 4 else "small", i) for i in range(12)], "k string, seq long")
    inp = order_input(df, ["seq"], rows_per=3, keys=["k"])
    assert "Aggregate" not in inp.df._jdf.queryExecution().optimizedPlan().toString()
    rows = inp.df.collect()
    assert inp.rows == len(rows) == 12
    assert all((r[BUCKET] == WHOLE) == (r.k == "small") for r in rows) and len({r[BUCKET] for r in rows}) > 2
