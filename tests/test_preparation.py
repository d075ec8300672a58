"""Preparation rules: date parsing, sampling, request checks, headers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.dates import parse_iso_day
from shelfcast.operators import prepare
from shelfcast.plans import datasets, exploration, preparation
from shelfcast.plans.preparation import request_checks, standardize_upload


def test_parse_iso_day_is_strict(spark):
    texts = ["2014-01-05", "2014-01-05 00:00:00", "", "n/a", "31.01.2014", "2014-02-30", "2014-01-05 12:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["d"] for r in df.select(parse_iso_day("t").alias("d")).collect()]
    assert got == [dt.date(2014, 1, 5), dt.date(2014, 1, 5), None, None, None, None, None, None]


def test_upload_headers_are_normalised_first(spark):
    # Made-up upload rows with padded, mixed-case German headers.
    raw = spark.createDataFrame(
        [("2014-01-02", 1, 10, 3.0, None, "BEVERAGES ")],
        "` Datum ` string, `Filialnr.` long, `Artikelnr.` long, `Stückzahlen` double, Aktion boolean, Familie string",
    )
    out = standardize_upload(raw).first()
    assert out["date"] == dt.date(2014, 1, 2)
    assert out["store_nbr"] == 1 and out["item_nbr"] == 10 and out["family"] == "BEVERAGES "
    assert out["onpromotion"] is None


def test_sample_is_exact_and_partition_independent(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "id")
    a = {r["id"] for r in prepare.sample_exact(df, "id", 300, 42).collect()}
    b = {r["id"] for r in prepare.sample_exact(df.repartition(7).orderBy(F.rand(3)), "id", 300, 42).collect()}
    assert len(a) == 300 and a == b
    assert prepare.sample_exact(df, "id", 10_000, 42).count() == 5000
    c = {r["id"] for r in prepare.sample_exact(df, "id", 300, 43).collect()}
    assert c != a


def test_request_rules_in_order(spark):
    stores = spark.createDataFrame([(1, "Guayas")], "store_nbr long, state string")
    # Made-up requests, one per rule.
    rows = [
        (1, "store", 1, None, None, dt.date(2014, 2, 1), 7, None),
        (2, "Store", 1, None, None, dt.date(2014, 2, 1), 7, None),
        (3, "store", 9, None, None, dt.date(2014, 2, 1), 7, None),
        (4, "family", 1, None, None, dt.date(2014, 2, 1), 7, None),
        (5, "item", 1, None, None, dt.date(2014, 2, 1), 7, 20),
        (6, "item", 1, None, 5, dt.date(2014, 2, 1), 7, 90),
        (7, "store", 1, None, None, dt.date(2014, 2, 1), 0, None),
        (8, "store", 1, None, None, dt.date(2014, 5, 1), 7, None),
        (9, "", 9, None, None, dt.date(2014, 5, 1), None, None),
        (10, "item", 1, None, 5, dt.date(2014, 3, 31), 30, 5),
    ]
    req = spark.createDataFrame(
        rows, "request_id long, level string, store_nbr long, family string, item_nbr long, start_date date, n_days int, min_days int"
    )
    got = {r["request_id"]: (r["valid"], r["reason"]) for r in request_checks(req, stores, "2014-01-01", "2014-03-31").collect()}
    assert got == {
        1: (True, None),
        2: (False, "unknown_level"),
        3: (False, "unknown_store"),
        4: (False, "missing_family"),
        5: (False, "missing_item"),
        6: (False, "bad_min_days"),
        7: (False, "bad_n_days"),
        8: (False, "start_outside_quarter"),
        9: (False, "unknown_level"),
        10: (True, None),
    }


def test_ingest_keeps_one_row_per_id(spark, odd_dir):
    staged = preparation.ingest_sales_files(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/store_item_sales.parquet")
    assert staged.count() == raw.select("id").distinct().count()
    assert staged.columns == schemas.SALES_COLUMNS


def test_approx_quartiles_rank_within_one_percent(spark, sf0001):
    approx = exploration.approx_unit_sales_quartiles(spark, sf0001).first()
    values = sorted(
        r["unit_sales"] for r in preparation.ingest_sales_files(spark, sf0001).where("unit_sales is not null").collect()
    )
    n = len(values)
    assert approx["count"] == n
    for q, name in [(0.25, "q25"), (0.5, "median"), (0.75, "q75")]:
        v = approx[name]
        ranks = [i for i, x in enumerate(values) if x == v]
        assert ranks, f"{name} is not a data value"
        target = q * (n - 1)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_quality_report_lists_weekdays_without_sales(spark):
    row = (1, dt.date(2014, 1, 1), 3, 7, 2.5, True, "BEVERAGES")  # a Wednesday
    schema = "id long, date date, store_nbr long, item_nbr long, unit_sales double, onpromotion boolean, family string"
    report = exploration.quality_report(spark.createDataFrame([row], schema)).where("section = 'weekday'")
    assert {r["name"]: r["value"] for r in report.collect()} == {str(d): 2.5 if d == 2 else 0.0 for d in range(7)}


def test_upload_is_compared_by_distinct_values(spark):
    """Made-up sales and upload rows: a correction repeated, one left out, unknown values, and rows on one side only."""
    schema = "date date, store_nbr long, item_nbr long, unit_sales double"
    day, nan = dt.date(2014, 1, 5), float("nan")
    sales = [(1, 5.0), (1, 7.0), (2, 5.0), (2, 7.0), (3, None), (4, None), (5, 1.0), (7, -0.0)]
    upload = [(1, 7.0), (1, 5.0), (1, 5.0), (2, 7.0), (3, nan), (4, 0.0), (6, 1.0), (6, 1.0), (7, 0.0)]
    frames = [spark.createDataFrame([(day, 1, *r) for r in rows], schema) for rows in (sales, upload)]
    found = {r["item_nbr"]: tuple(r)[3:] for r in preparation.compare_sources(*frames).collect()}
    assert found == {
        1: (2, 3, "equal"), 2: (2, 1, "different"), 3: (1, 1, "equal"), 4: (1, 1, "different"),
        5: (1, 0, "only_sales"), 6: (0, 2, "only_upload"), 7: (1, 1, "equal"),
    }


SALES_ROWS = [(i % 40, dt.date(2014, 1, 1 + i % 40 % 20), 1 + i % 2, 7, 2.0, None) for i in range(80)]  # every id twice
SALES_COLUMNS = "id long, date date, store_nbr long, item_nbr long, unit_sales double, onpromotion boolean"


def test_region_holds_each_delivered_id_once(spark):
    sales = spark.createDataFrame(SALES_ROWS, SALES_COLUMNS)
    stores = spark.createDataFrame([(1, "Guayas"), (2, "Other")], "store_nbr long, state string")
    products = spark.createDataFrame([(7, "DAIRY")], "item_nbr long, family string")
    rows = datasets.build_region(sales, stores, products).collect()
    assert sorted(r["id"] for r in rows) == list(range(0, 40, 2))


def test_tasks_grow_with_the_rows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(prepare, "ROWS_PER_TASK", 5)
    spark.createDataFrame(SALES_ROWS, SALES_COLUMNS).write.parquet(f"{tmp_path}/store_item_sales.parquet")
    sales = spark.read.parquet(f"{tmp_path}/store_item_sales.parquet")
    assert datasets.dedupe_and_cluster(sales).rdd.getNumPartitions() == 16
    for job in (preparation.validate_sales_keys, exploration.series_coverage, exploration.series_gap_report):
        found = job(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() == 16
    days = {(r["store_nbr"], r["n_days"]) for r in exploration.series_coverage(spark, str(tmp_path)).collect()}
    assert days == {(1, 10), (2, 10)}
    keys = preparation.validate_sales_keys(spark, str(tmp_path)).collect()
    assert len(keys) == 20 and {(r["n_ids"], r["last_id"] - r["first_id"], r["n_sales_values"]) for r in keys} == {(2, 20, 1)}
