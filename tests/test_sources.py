import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.jobs.outputs import exactly_once_reading_files
from tidemark.operators.parse import PERSON_SCHEMA
from tidemark.sources import read_csv, read_lines, read_table, sequence, stream_lines
from tidemark.testing import normalized_rows, spark_rows


def test_sequence_includes_both_ends(spark):
    df = sequence(spark, 0, 100).where(F.col("value") % 5 == 0)
    assert df.count() == 21


def test_csv_with_header_binds_by_position_and_keeps_rejects(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-csv-")
    # made-up person records for the test
    with open(os.path.join(folder, "people.csv"), "w") as fh:
        fh.write("id,name,age,score,cls\np1,Ann Lee,41,8,c01\np2,Bo Li,n/a,8,c02\n")
    out = read_csv(spark, folder, PERSON_SCHEMA, reject_column="_bad").orderBy("id").collect()
    assert (out[0].id, out[0].age, out[0]._bad) == ("p1", 41, None)
    assert out[1].age is None and out[1]._bad == "p2,Bo Li,n/a,8,c02"


def test_lines_and_line_stream(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-lines-")
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("hello nihao\nhello nihao1\n")
    assert read_lines(spark, folder).count() == 2
    q = (stream_lines(spark, folder).writeStream.format("memory").queryName("lines_seen")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.table("lines_seen").count() == 2


def test_literal_rows_carry_their_position(spark):
    from tidemark.sources import from_rows

    df = from_rows(spark, [("ada", "north", 800), ("ben", "north", 1000)], "f0 string, f1 string, f2 int")
    assert [(r.pos, r.f0) for r in df.orderBy("pos").collect()] == [(0, "ada"), (1, "ben")]


@pytest.mark.parametrize("partition", [[], ["sensor_id"]], ids=["part files", "partitioned by sensor"])
def test_a_table_in_several_part_files_is_streamed_whole(spark, data_root, partition):
    table = read_table(spark, f"{data_root}/sf0.001", "sensor_readings")
    land = tempfile.mkdtemp(prefix="tidemark-parts-")
    table.where("seq % 5 > 0").repartition(3).write.partitionBy(*partition).parquet(f"{land}/sensor_readings.parquet")
    # a further file beside the folder
    pq.write_table(table.where("seq % 5 = 0").toArrow(), f"{land}/sensor_readings-0001.parquet")
    got = exactly_once_reading_files(spark, land)
    assert normalized_rows(spark_rows(got)) == normalized_rows(spark_rows(table))
