from pyspark.sql import functions as F

from tidemark.functions.text import WHITESPACE, decimal_double, digits_int, split_tokens, utf16_length, whole_long
from tidemark.functions.time import epoch_ms_text, micros_to_ms, parse_utc_seconds


def test_split_keeps_inner_and_drops_trailing_empties(spark):
    df = spark.createDataFrame([("a##b",), ("#a",), ("a##",), ("",), ("#",), (None,)], "s string")
    got = [r[0] for r in df.select(split_tokens("s", "#")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a"], [""], [], None]


def test_split_on_single_whitespace_characters(spark):
    df = spark.createDataFrame([(" a\tb  c \n",), ("\t\t",)], "s string")
    got = [r[0] for r in df.select(split_tokens("s", WHITESPACE, regex=True)).collect()]
    assert got == [["", "a", "b", "", "c"], []]


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("héllo",), ("😀",), ("",)], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [5, 2, 0]


def test_time_text_and_millis_are_utc_and_floor(spark):
    df = spark.createDataFrame([(1709251335646,)], "ms long")
    assert df.select(epoch_ms_text("ms")).first()[0] == "2024-03-01 00:02:15.646"
    ts = spark.createDataFrame([(1709251277707891,)], "us long").select(
        F.timestamp_micros("us").alias("t"))
    assert ts.select(micros_to_ms("t")).first()[0] == 1709251277707


def test_strict_utc_parse(spark):
    df = spark.createDataFrame([("2024-03-01 00:08:53",), ("2024-03-01 25:08:53",),
                                ("2024-03-01T00:08:53",), ("2024-03-01 00:08:53 ",)], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_utc_seconds("s"))).collect()]
    assert got == [1709251733000000, None, None, None]


def test_time_text_ignores_the_session_zone_and_its_gaps(spark):
    # 2024-03-10 02:01:44.744 UTC falls in New York's daylight-saving gap
    df = spark.createDataFrame([(1710036104744,), (-1,)], "ms long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(epoch_ms_text("ms")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-03-10 02:01:44.744", "1969-12-31 23:59:59.999"]


def test_a_line_break_at_the_end_belongs_to_the_text(spark):
    df = spark.createDataFrame([("hello \n", "85\r", "85\n", "8.5\n"), ("hello ", "85", "-85", "8.5")], "s string, i string, l string, d string")
    got = df.select(split_tokens("s", " "), digits_int("i"), whole_long("l"), decimal_double("d")).collect()
    assert [tuple(r) for r in got] == [(["hello", "\n"], None, None, None), (["hello"], 85, -85, 8.5)]
