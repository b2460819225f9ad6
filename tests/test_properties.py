"""Order-dependent operators agree with small plain-Python models on random inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.control import timed_gate
from tidemark.operators.lateness import split_late
from tidemark.operators.patterns import strict_sequence
from tidemark.plans.scan import ROWS_PER_BUCKET_CONF

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def gate_model(switches, readings):
    events = []
    for t, d in switches:
        if d is not None and d > 0:
            events += [(t, 1, True), (t + d, 0, False)]
    passed = []
    for seq, t in readings:
        before = [e for e in events if (e[0], e[1]) <= (t, 2)]
        if before and max(before)[2]:
            passed.append(seq)
    return sorted(passed)


@SETTINGS
@given(switches=st.lists(st.tuples(st.integers(0, 50), st.one_of(st.none(), st.integers(-2, 20))), max_size=6),
       times=st.lists(st.integers(0, 70), min_size=1, max_size=25), per=st.sampled_from(["", "3"]))
def test_gate_matches_model(spark, switches, times, per):
    spark.conf.set(ROWS_PER_BUCKET_CONF, per) if per else spark.conf.unset(ROWS_PER_BUCKET_CONF)
    sw = spark.createDataFrame([(i, "s", t, d) for i, (t, d) in enumerate(switches)],
                               "seq long, id string, issued long, dur long")
    rd = spark.createDataFrame([(i, "s", t) for i, t in enumerate(times)], "seq long, id string, ts long")
    got = sorted(r.seq for r in timed_gate(rd, sw, "id", "ts", "issued", "dur").collect())
    spark.conf.unset(ROWS_PER_BUCKET_CONF)
    assert got == gate_model(switches, list(enumerate(times)))


@SETTINGS
@given(ts=st.lists(st.integers(0, 100), min_size=1, max_size=30), per=st.sampled_from(["", "4"]))
def test_late_split_matches_model(spark, ts, per):
    spark.conf.set(ROWS_PER_BUCKET_CONF, per) if per else spark.conf.unset(ROWS_PER_BUCKET_CONF)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "seq long, ts long")
    got = sorted(r.seq for r in split_late(df, ["seq"], "ts").where("is_late").collect())
    spark.conf.unset(ROWS_PER_BUCKET_CONF)
    want = [i for i, t in enumerate(ts) if i > 0 and t < max(ts[:i]) - 1]
    assert got == want


@SETTINGS
@given(kinds=st.lists(st.sampled_from(["fail", "ok"]), min_size=1, max_size=30),
       gaps=st.lists(st.integers(0, 40), min_size=30, max_size=30), per=st.sampled_from(["", "3"]))
def test_three_failures_match_model(spark, kinds, gaps, per):
    spark.conf.set(ROWS_PER_BUCKET_CONF, per) if per else spark.conf.unset(ROWS_PER_BUCKET_CONF)
    times = [sum(gaps[:i + 1]) for i in range(len(kinds))]
    df = spark.createDataFrame([("u", i, t, k) for i, (t, k) in enumerate(zip(times, kinds))],
                               "user string, id long, t long, kind string")
    fail = F.col("kind") == "fail"
    got = sorted(r.s2_id for r in strict_sequence(df, ["user"], ["t", "id"], [fail] * 3, ["id", "t"],
                                                  within=("t", 60)).collect())
    spark.conf.unset(ROWS_PER_BUCKET_CONF)
    want = [i for i in range(2, len(kinds))
            if kinds[i] == kinds[i - 1] == kinds[i - 2] == "fail" and times[i] - times[i - 2] < 60]
    assert got == want
