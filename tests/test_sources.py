"""Readers, staged tables, exports and run records."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.sources.staging import complete_version, stage_once, stage_table
from shelfcast.streaming.jobs import delivery_stream
from shelfcast.sources.tables import read_sales


def test_csv_sales_are_read_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows with the columns in another order and one extra column.
    rows = [("2014-01-02", "7", "1", "100", "2.5", "true", "x"), ("2014-01-03", "8", "1", "100", "NaN", "", "y")]
    df = spark.createDataFrame(rows, "date string, id string, store_nbr string, item_nbr string, unit_sales string, onpromotion string, note string")
    df.coalesce(1).write.option("header", True).csv(folder + "/sales.csv")
    out = read_sales(spark, folder + "/sales.csv").orderBy("id").collect()
    assert [c for c in out[0].asDict()] == schemas.SALES_COLUMNS
    assert out[0]["id"] == 7 and out[0]["date"] == dt.date(2014, 1, 2) and out[0]["unit_sales"] == 2.5
    assert out[0]["onpromotion"] is True
    assert out[1]["unit_sales"] is None and out[1]["onpromotion"] is None


def test_stage_once_reuses_until_inputs_change(spark):
    folder = tempfile.mkdtemp(prefix="stage-")
    src = folder + "/input.parquet"
    spark.range(5).write.parquet(src)
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(src).withColumn("twice", F.col("id") * 2)

    a = stage_once(spark, "doubled", [src], {"v": 1}, build)
    b = stage_once(spark, "doubled", [src], {"v": 1}, build)
    assert a.count() == b.count() == 5 and len(calls) == 1
    spark.range(7).write.mode("overwrite").parquet(src)
    c = stage_once(spark, "doubled", [src], {"v": 1}, build)
    assert c.count() == 7 and len(calls) == 2


def test_unfinished_versions_are_passed_over(spark):
    path = tempfile.mkdtemp(prefix="versions-") + "/table"
    first = stage_table(spark.range(5), path)
    spark.range(2).write.parquet(path + "/9-stopped")
    os.remove(path + "/9-stopped/_SUCCESS")
    assert spark.read.parquet(complete_version(spark, path)).count() == 5
    stage_table(spark.range(7), path)
    assert spark.read.parquet(complete_version(spark, path)).count() == 7 and first.count() == 5


def test_streams_read_files_and_folders(spark):
    folder = tempfile.mkdtemp(prefix="mixed-")
    spark.range(5).repartition(3).write.parquet(folder + "/t_1.parquet")
    spark.range(4).coalesce(1).write.parquet(folder + "/other")
    os.rename(glob.glob(folder + "/other/part-*.parquet")[0], folder + "/t_2.parquet")
    stream = delivery_stream(spark, folder, "t", "id long").writeStream.format("memory").queryName("mixed_files")
    stream.option("checkpointLocation", folder + "/progress").trigger(availableNow=True).start().awaitTermination()
    assert spark.table("mixed_files").count() == 9
