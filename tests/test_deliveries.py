"""Deliveries: exact CSV text, headers in any order, corrections merged in any order, partitions replaced whole."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schemas
from shelfcast.operators.versions import apply_delivery, current_versions, deal_by_key
from shelfcast.plans.deliveries import SNAPSHOT_KEYS, SNAPSHOT_SCHEMA, current_sales_snapshot, load_csv_deliveries
from shelfcast.sources.deliveries import read_csv_folder
from shelfcast.sources.partitions import read_partitions, replace_partitions, version_exists

#: Made-up deliveries: a correction, a late correction of the same key, a repeated row, a null that replaces a value.
DELIVERIES = [
    [(1, dt.date(2014, 1, 31), 1, 10, 5.0, None), (2, dt.date(2014, 2, 1), 1, 10, -2.0, True)],
    [(3, dt.date(2014, 1, 31), 1, 10, 7.0, False), (1, dt.date(2014, 1, 31), 1, 10, 5.0, None)],
    [(4, dt.date(2014, 2, 1), 1, 10, None, None), (5, dt.date(2014, 2, 1), 2, 10, 1.5, None)],
]
CURRENT = [
    (dt.date(2014, 1, 31), 1, 10, 3, 7.0, False, 2),
    (dt.date(2014, 2, 1), 1, 10, 4, None, None, 2),
    (dt.date(2014, 2, 1), 2, 10, 5, 1.5, None, 1),
]


def frames(spark, deliveries=DELIVERIES):
    return [spark.createDataFrame(rows, schemas.SALES_SCHEMA) for rows in deliveries]


def test_deliveries_in_any_order_give_the_same_snapshot(spark, tmp_path):
    for n, order in enumerate(itertools.permutations(frames(spark))):
        path = str(tmp_path / str(n))
        for delivery in (*order, order[0]):  # one is applied twice
            apply_delivery(delivery, path, SNAPSHOT_KEYS)
        assert sorted(map(tuple, read_partitions(spark, path + "/current", SNAPSHOT_SCHEMA).collect())) == CURRENT


def test_versions_are_shuffled_once(spark, capsys):
    one, two, three = frames(spark)
    versions = deal_by_key(one.union(two).union(three), SNAPSHOT_KEYS).dropDuplicates([*SNAPSHOT_KEYS, "id"])
    current = current_versions(versions, SNAPSHOT_KEYS)
    assert sorted(map(tuple, current.select(*SNAPSHOT_SCHEMA.replace(",", "").split()[::2]).collect())) == CURRENT
    current.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_snapshot_job_merges_only_new_files(spark, tmp_path):
    table = tmp_path / "store_item_sales.parquet"
    one, two, three = frames(spark)
    one.union(two).coalesce(1).write.parquet(str(table))
    assert current_sales_snapshot(spark, str(tmp_path)).count() == 2
    three.coalesce(1).write.mode("append").parquet(str(table))
    found = current_sales_snapshot(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == CURRENT
    assert sorted(map(tuple, current_sales_snapshot(spark, str(tmp_path)).collect())) == CURRENT
    january = [f for f in found.inputFiles() if "2014-01" in f]
    assert january and not set(january) & {f for f in found.inputFiles() if "2014-02" in f}


def test_a_replaced_file_starts_a_new_snapshot(spark, tmp_path):
    table = str(tmp_path / "store_item_sales.parquet")
    one, two, _ = frames(spark)
    one.write.parquet(table)
    current_sales_snapshot(spark, str(tmp_path)).count()
    two.write.mode("overwrite").parquet(table)
    assert {r["id"] for r in current_sales_snapshot(spark, str(tmp_path)).collect()} == {3}


def test_unfinished_versions_do_not_count(spark, tmp_path):
    path = str(tmp_path)
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "part string, value int")
    replace_partitions(rows, path, "part", order=1)
    replace_partitions(rows.where("part = 'a'").withColumn("value", F.lit(9)), path, "part", order=2)
    assert version_exists(spark, path, 2)
    (marker,) = tmp_path.glob("*2-*/_SUCCESS")
    assert {r[0] for r in read_partitions(spark, path, "value int").collect()} == {9, 2}
    marker.rename(marker.with_name("_stopped"))  # as if the job had been stopped before it finished
    assert {r[0] for r in read_partitions(spark, path, "value int").collect()} == {1, 2}
    assert not version_exists(spark, path, 2)
    assert [r[0] for r in read_partitions(spark, path, "value int", ["b", "c"]).collect()] == [2]


def write(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")


def test_csv_text_is_kept_exactly(spark, tmp_path):
    """Made-up catalogue rows with quotes, commas, line breaks, blanks, empty text and null, headers in two orders."""
    write(tmp_path / "p" / "1.csv", "item_nbr,family,class,perishable", '1,"A ""B"", C",5,0', '2,"two\nlines\r\nand more",,1', "3, BEVERAGES ,7,1")
    write(tmp_path / "p" / "2.csv", "\ufeffnote,perishable,family,item_nbr,class", 'x,0,"",4,8', "y,,,5,", 'z,1,"\\",6,9')
    write(tmp_path / "p" / "3.csv", "item_nbr,family,class,perishable")
    (tmp_path / "p" / "4.csv").write_text("")
    rows = {r["item_nbr"]: tuple(r)[1:] for r in read_csv_folder(spark, str(tmp_path / "p"), schemas.PRODUCTS_SCHEMA).collect()}
    assert rows == {
        1: ('A "B", C', 5, 0), 2: ("two\nlines\r\nand more", None, 1), 3: (" BEVERAGES ", 7, 1),
        4: ("", 8, 0), 5: (None, None, None), 6: ("\\", 9, 1),
    }
    write(tmp_path / "q" / "1.csv", "item_nbr,family", "1,A")
    with pytest.raises(ValueError, match="class"):
        read_csv_folder(spark, str(tmp_path / "q"), schemas.PRODUCTS_SCHEMA)


def test_load_csv_deliveries_joins_the_catalogues(spark, tmp_path):
    """Made-up deliveries: a repeated id, a store and an item without a match, more digits than a float has."""
    write(tmp_path / "store_item_sales" / "1.csv", "id,date,store_nbr,item_nbr,unit_sales,onpromotion", "1,2014-01-01,1,10,0.1234567890123456,true", "2,2014-01-02,9,99,NaN,")
    write(tmp_path / "store_item_sales" / "2.csv", "date,id,store_nbr,item_nbr,unit_sales,onpromotion", "2014-01-01,1,1,10,0.1234567890123456,true", "2014-01-03,3,1,10,-4.0,false")
    write(tmp_path / "stores" / "1.csv", "store_nbr,city,state,type,cluster", "1,Bahía,Guayas,A,3")
    write(tmp_path / "products" / "1.csv", "item_nbr,family,class,perishable", '10,"BEVERAGES ",1,0')
    found = {r["id"]: tuple(r)[1:] for r in load_csv_deliveries(spark, str(tmp_path)).collect()}
    assert found == {
        1: (dt.date(2014, 1, 1), 1, 10, 0.1234567890123456, True, "BEVERAGES ", 0, "Bahía", "Guayas"),
        2: (dt.date(2014, 1, 2), 9, 99, None, None, None, None, None, None),
        3: (dt.date(2014, 1, 3), 1, 10, -4.0, False, "BEVERAGES ", 0, "Bahía", "Guayas"),
    }


def test_only_files_with_line_breaks_are_read_whole(spark, tmp_path):
    """Made-up files: one of plain lines, one whose quoted fields go over two lines."""
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    (tmp_path / "plain 1.csv").write_text("id,name\n" + "".join(f'{n},"a ""{n}"", b"\n' for n in range(4000)))
    (tmp_path / "breaks.csv").write_text("name,id\n" + "".join(f'"a\n{n}",{n}\n' for n in range(4000, 8000)))
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        found = read_csv_folder(spark, str(tmp_path), schema)
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    assert {r["id"]: r["name"] for r in rows} == {n: f'a "{n}", b' if n < 4000 else f"a\n{n}" for n in range(8000)} and len(rows) == 8000
    assert len({r["task"] for r in rows if r["id"] < 4000}) > 2
    assert len({r["task"] for r in rows if r["id"] >= 4000}) == 1
