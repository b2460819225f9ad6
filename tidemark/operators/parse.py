"""Parse raw text lines into typed records, routing bad lines to a reject output.

Every parser returns the input with a ``valid`` flag and typed columns, so a
single pass feeds both outputs: ``accepted(df)`` and ``rejected(df)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import decimal_double, digits_int, split_tokens, whole_long
from tidemark.functions.time import parse_utc_seconds

# Person CSV records: header line and the schema its fields bind to by position.
PERSON_HEADER = "id,name,age,score,cls"
PERSON_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
                              T.StructField("age", T.IntegerType()), T.StructField("score", T.IntegerType()),
                              T.StructField("cls", T.StringType())])


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("valid")).select(*columns)


def rejected(parsed: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """The reject output: line number and raw text of every invalid line."""
    return parsed.where(~F.col("valid")).select(line_no, line)


def parse_login(df: DataFrame, line: str = "line", trailing_commas: bool = False) -> DataFrame:
    """``user_id,ip,type,yyyy-MM-dd HH:mm:ss`` (UTC) into typed login events.

    Valid lines split on commas into exactly four fields and have a strictly
    parsed time.  Fields are not trimmed, so ``FAIL`` and `` fail`` stay as
    written.  ``trailing_commas`` drops empty fields at a line's end first.  Adds
    ``user_id``, ``ip``, ``type``, ``event_time`` and ``valid``.
    """
    fields = split_tokens(F.col(line), ",") if trailing_commas else F.split(F.col(line), ",", -1)
    out = df.withColumn("_tm_p", fields)
    ok4 = F.coalesce(F.size("_tm_p") == 4, F.lit(False))
    out = out.select("*", F.when(ok4, F.col("_tm_p")[0]).alias("user_id"),
                     F.when(ok4, F.col("_tm_p")[1]).alias("ip"),
                     F.when(ok4, F.col("_tm_p")[2]).alias("type"),
                     F.when(ok4, parse_utc_seconds(F.col("_tm_p")[3])).alias("event_time"))
    return out.withColumn("valid", ok4 & F.col("event_time").isNotNull()).drop("_tm_p")


def parse_shares(df: DataFrame, line: str = "line") -> DataFrame:
    """``id total per`` on single spaces into ``id``, ``total`` (64-bit whole
    number) and ``per`` (decimal); exactly three tokens, so two spaces between
    fields reject a line and a trailing space does not."""
    out = df.withColumn("_tm_p", split_tokens(F.col(line), " "))
    ok3 = F.coalesce(F.size("_tm_p") == 3, F.lit(False))
    out = out.select("*", F.when(ok3, F.col("_tm_p")[0]).alias("id"),
                     F.when(ok3, whole_long(F.col("_tm_p")[1])).alias("total"),
                     F.when(ok3, decimal_double(F.col("_tm_p")[2])).alias("per"))
    return out.withColumn("valid", ok3 & F.col("total").isNotNull() & F.col("per").isNotNull()
                          ).drop("_tm_p")


def parse_students(df: DataFrame, line: str = "line") -> DataFrame:
    """``name gender age class score1 score2`` into a nested record.

    Exactly six space-separated tokens; age and scores digits only within 32
    bits.  Adds ``name``, ``gender``, ``age`` and ``class_and_score`` =
    ``struct(class_name, scores struct(score1, score2))`` plus ``valid``.
    """
    out = df.withColumn("_tm_p", split_tokens(F.col(line), " "))
    ok6 = F.coalesce(F.size("_tm_p") == 6, F.lit(False))
    p = F.col("_tm_p")
    out = out.select("*", F.when(ok6, p[0]).alias("name"), F.when(ok6, p[1]).alias("gender"),
                     F.when(ok6, digits_int(p[2])).alias("age"),
                     F.when(ok6, p[3]).alias("_tm_class"),
                     F.when(ok6, digits_int(p[4])).alias("_tm_s1"),
                     F.when(ok6, digits_int(p[5])).alias("_tm_s2"))
    valid = ok6 & F.col("age").isNotNull() & F.col("_tm_s1").isNotNull() & F.col("_tm_s2").isNotNull()
    nested = F.struct(F.col("_tm_class").alias("class_name"),
                      F.struct(F.col("_tm_s1").alias("score1"),
                               F.col("_tm_s2").alias("score2")).alias("scores"))
    return (out.withColumn("valid", valid).withColumn("class_and_score", nested)
            .drop("_tm_p", "_tm_class", "_tm_s1", "_tm_s2"))


def parse_person_csv(df: DataFrame, line: str = "line") -> DataFrame:
    """CSV person records bound by position to ``id, name, age, score, cls``.

    Lines equal to the header are dropped (not rejected).  Fields are not
    trimmed and nothing is quoted; a line needs exactly five fields with age
    and score digits only within 32 bits.  Adds the typed fields and ``valid``.
    """
    body = df.where(F.col(line) != PERSON_HEADER)
    fields = F.split(F.col(line), ",", -1)
    out = body.withColumn("_tm_p", fields)
    ok5 = F.coalesce(F.size("_tm_p") == 5, F.lit(False))
    p = F.col("_tm_p")
    out = out.select("*", *[F.when(ok5, p[i]).alias(f.name) if f.dataType.simpleString() == "string"
                            else F.when(ok5, digits_int(p[i])).alias(f.name)
                            for i, f in enumerate(PERSON_SCHEMA.fields)])
    valid = ok5 & F.col("age").isNotNull() & F.col("score").isNotNull()
    return out.withColumn("valid", valid).drop("_tm_p", "_tm_r")
