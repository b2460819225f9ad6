"""Jobs over delimited record lines: shares, students and persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.outputs import checkpoint_of
from tidemark.operators.parse import (accepted, parse_person_csv, parse_shares,
                                      parse_students, rejected)
from tidemark.operators.running import retract_changelog, running_fold, running_sum
from tidemark.session import fresh_path
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming.sinks import exactly_once_files

# Share id selected by the SQL query of ``share_select_where``.
SELECTED_SHARE = "shr000000"


def shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share lines with typed ``id, total, per`` and a ``valid`` flag."""
    return parse_shares(read_table(spark, data_dir, "share_lines"))


def share_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected(shares(spark, data_dir))


_SHARES = """
WITH p AS (SELECT line_no, line,
                  CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS t FROM share_lines),
s AS (SELECT line_no, t[1] AS id, TRY_CAST(t[2] AS BIGINT) AS total FROM p
      WHERE len(t) = 3 AND regexp_full_match(t[2], '-?[0-9]+')
        AND regexp_full_match(t[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')),
v AS (SELECT * FROM s WHERE total IS NOT NULL)
"""


SHARE_REJECTS_SQL = _SHARES + """
SELECT line_no, line FROM share_lines WHERE line_no NOT IN (SELECT line_no FROM v)
"""


def share_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of totals per share id after every valid line, in line order."""
    valid = accepted(shares(spark, data_dir), ["line_no", "id", "total"])
    out = running_sum(valid, ["id"], ["line_no"], "total", "running_total")
    return out.select("line_no", "id", "running_total")


SHARE_RUNNING_TOTAL_SQL = _SHARES + """
SELECT line_no, id, sum(total) OVER (PARTITION BY id ORDER BY line_no
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM v
"""


def share_select_where(spark: SparkSession, data_dir: str, share_id: str = SELECTED_SHARE,
                       view: str = "live_share_lines", output: str | None = None) -> DataFrame:
    """Register the live share records as a named table and append one id's rows to ``output`` as they
    arrive, selected with SQL; returns what was appended so far."""
    output = output or fresh_path(spark, "selected_shares")
    live = parse_shares(stream_table(spark, data_dir, "share_lines"))
    accepted(live, ["line_no", "id", "total", "per"]).createOrReplaceTempView(view)
    selected = spark.sql(f"SELECT line_no, id, total FROM {view} WHERE id = :share_id", args={"share_id": share_id})
    exactly_once_files(selected, output, checkpoint_of(output, data_dir), available_now=True).awaitTermination()
    return spark.read.schema("line_no long, id string, total long").parquet(output)


SHARE_SELECT_WHERE_SQL = _SHARES + "SELECT line_no, id, total FROM v WHERE id = 'shr000000'"


def share_total_changelog(spark: SparkSession, data_dir: str, view: str = "shares") -> DataFrame:
    """The per-id sum of totals as a changelog of retractions and additions."""
    valid = accepted(shares(spark, data_dir), ["line_no", "id", "total", "per"])
    valid.createOrReplaceTempView(view)
    out = retract_changelog(spark.table(view), ["id"], ["line_no"], "total", "total_sum")
    return out.select("line_no", F.col("change").cast("int"), "id", "is_add", "total_sum")


SHARE_TOTAL_CHANGELOG_SQL = _SHARES + """,
r AS (SELECT line_no, id, total,
             sum(total) OVER (PARTITION BY id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS before FROM v)
SELECT line_no, 0 AS change, id, true AS is_add, total AS total_sum FROM r WHERE before IS NULL
UNION ALL SELECT line_no, 0, id, false, before FROM r WHERE before IS NOT NULL AND total <> 0
UNION ALL SELECT line_no, 1, id, true, before + total FROM r WHERE before IS NOT NULL AND total <> 0
"""


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_students(read_table(spark, data_dir, "student_lines"))


def student_record_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested typed student records of the valid lines; ``student_rejects`` has the rest."""
    return accepted(students(spark, data_dir),
                    ["line_no", "name", "gender", "age", "class_and_score"])


def student_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected(students(spark, data_dir))


_STUDENTS = """
WITH p AS (SELECT line_no,
                  CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS t FROM student_lines),
v AS (SELECT line_no, t[1] AS name, t[2] AS gender, TRY_CAST(t[3] AS INTEGER) AS age, t[4] AS class_name,
             TRY_CAST(t[5] AS INTEGER) AS score1, TRY_CAST(t[6] AS INTEGER) AS score2
      FROM p WHERE len(t) = 6 AND regexp_full_match(t[3], '[0-9]+') AND regexp_full_match(t[5], '[0-9]+')
        AND regexp_full_match(t[6], '[0-9]+')),
s AS (SELECT * FROM v WHERE age IS NOT NULL AND score1 IS NOT NULL AND score2 IS NOT NULL)
"""
STUDENT_RECORD_PARSE_SQL = _STUDENTS + """
SELECT line_no, name, gender, age,
       {'class_name': class_name, 'scores': {'score1': score1, 'score2': score2}} AS class_and_score FROM s
"""


STUDENT_REJECTS_SQL = _STUDENTS + """
SELECT line_no, line FROM student_lines WHERE line_no NOT IN (SELECT line_no FROM s)
"""


def student_nested_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's records folded in line order: texts joined by ``:``,
    numbers summed, rebuilt as the nested record."""
    valid = student_record_parse(spark, data_dir).select(
        "line_no", "name", "gender", "age", F.col("class_and_score.class_name").alias("class_name"),
        F.col("class_and_score.scores.score1").alias("score1"),
        F.col("class_and_score.scores.score2").alias("score2"))
    out = running_fold(valid.withColumn("_n", F.col("name")), ["name"], ["line_no"],
                       joins={"_n": ":", "gender": ":", "class_name": ":"},
                       sums=["age", "score1", "score2"],
                       names={"_n": "folded_name", "gender": "f_gender", "class_name": "f_class",
                              "age": "f_age", "score1": "f_s1", "score2": "f_s2"})
    nested = F.struct(F.col("f_class").alias("class_name"),
                      F.struct(F.col("f_s1").alias("score1"), F.col("f_s2").alias("score2")).alias("scores"))
    return out.select("line_no", "name", "folded_name", F.col("f_gender").alias("gender"),
                      F.col("f_age").alias("age"), nested.alias("class_and_score"))


STUDENT_NESTED_REDUCE_SQL = _STUDENTS + """
SELECT line_no, name, string_agg(name, ':') OVER w AS folded_name, string_agg(gender, ':') OVER w AS gender,
       sum(age) OVER w AS age,
       {'class_name': string_agg(class_name, ':') OVER w,
        'scores': {'score1': sum(score1) OVER w, 'score2': sum(score2) OVER w}} AS class_and_score
FROM s WINDOW w AS (PARTITION BY name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def tuple_field_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples ``(name, class, score1)`` folded per name in line order: names
    joined by ``f0``, classes by ``f1``, scores summed."""
    valid = student_record_parse(spark, data_dir).select(
        "line_no", "name", F.col("name").alias("_f0"),
        F.col("class_and_score.class_name").alias("_f1"),
        F.col("class_and_score.scores.score1").alias("_f2"))
    out = running_fold(valid, ["name"], ["line_no"], joins={"_f0": "f0", "_f1": "f1"},
                       sums=["_f2"], names={"_f0": "f0", "_f1": "f1", "_f2": "f2"})
    return out.select("line_no", "name", "f0", "f1", "f2")


TUPLE_FIELD_REDUCE_SQL = _STUDENTS + """
SELECT line_no, name, string_agg(name, 'f0') OVER w AS f0, string_agg(class_name, 'f1') OVER w AS f1,
       sum(score1) OVER w AS f2
FROM s WINDOW w AS (PARTITION BY name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_person_csv(read_table(spark, data_dir, "roster_csv"))


def person_csv_query(spark: SparkSession, data_dir: str, view: str = "person") -> DataFrame:
    """Person CSV records bound by position, registered as a named table and
    queried with SQL; ``person_rejects`` reports the lines that do not bind."""
    accepted(persons(spark, data_dir), ["line_no", "id", "name", "age", "score", "cls"]
             ).createOrReplaceTempView(view)
    return spark.sql(f"SELECT line_no, id, name, age, score, cls FROM {view}")


def person_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected(persons(spark, data_dir))


PERSON_CSV_QUERY_SQL = """
WITH p AS (SELECT line_no, string_split(line, ',') AS f FROM roster_csv WHERE line <> 'id,name,age,score,cls')
SELECT line_no, f[1] AS id, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS age, TRY_CAST(f[4] AS INTEGER) AS score,
       f[5] AS cls
FROM p WHERE len(f) = 5 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
  AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
"""

PERSON_REJECTS_SQL = """
SELECT line_no, line FROM roster_csv
WHERE line <> 'id,name,age,score,cls' AND line_no NOT IN (
  SELECT line_no FROM (""" + PERSON_CSV_QUERY_SQL + """))
"""

LINE_TABLES = ["login_log", "share_lines", "student_lines", "roster_csv"]


def text_lines_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of several line tables merged, every duplicate kept."""
    parts = [read_table(spark, data_dir, t).select(F.lit(t).alias("source"), "line_no", "line")
             for t in LINE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TEXT_LINES_UNION_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, line_no, line FROM {t}" for t in LINE_TABLES)


def enrich_with_side_file(spark: SparkSession, lines: DataFrame, side_file: str) -> DataFrame:
    """Append the content of a small side file, its lines joined without
    separator, to every ``line``; the side text is read once and broadcast to
    every task.  Output: ``line_no, enriched``; no row is dropped."""
    from tidemark.operators.joins import append_side_text, read_side_file

    out = append_side_text(lines, "line", read_side_file(spark, side_file), "side_text", "enriched")
    return out.select("line_no", "enriched")


def side_file_enrichment(spark: SparkSession, data_dir: str, side_file: str) -> DataFrame:
    """Every student line with the side file's text appended."""
    return enrich_with_side_file(spark, read_table(spark, data_dir, "student_lines"), side_file)
