"""Streaming jobs end with the same rows as their batch counterparts, also
when deliveries arrive in several files, copies of an id arrive in different
files, and the job is stopped and restarted between deliveries."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators import prepare
from shelfcast.plans import datasets
from shelfcast.plans.preparation import ingest_german_upload
from shelfcast.sources.tables import Tables
from shelfcast.streaming import jobs


def delivery_folder(odd_dir: str) -> tuple[str, list[str]]:
    """A folder with the dimension tables and the sales fact split into three
    deliveries: early ids, late ids (old dates among them) and a repeated
    block of already delivered rows."""
    folder = tempfile.mkdtemp(prefix="deliveries-")
    for name in ("stores.parquet", "products.parquet", "filial_upload.parquet"):
        shutil.copy(os.path.join(odd_dir, name), os.path.join(folder, name))
    sales = pq.read_table(os.path.join(odd_dir, "store_item_sales.parquet"))
    n = sales.num_rows
    first, second = sales.slice(0, n // 2), sales.slice(n // 2)
    repeated = sales.slice(n // 4, max(1, n // 20))
    parts = [("store_item_sales_1.parquet", first), ("store_item_sales_2.parquet", second), ("store_item_sales_3.parquet", repeated)]
    return folder, [(os.path.join(folder, f), t) for f, t in parts]


def delivered_sales(spark, folder):
    files = [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.startswith("store_item_sales_")]
    return spark.read.schema(schemas.SALES_SCHEMA).parquet(*files)


def batch_region(spark, folder):
    stores = Tables(spark, folder).stores()
    region = prepare.clean_sales(prepare.filter_region(delivered_sales(spark, folder), stores, "Guayas"))
    return prepare.dedupe_ids(region)


def same_rows(a, b) -> bool:
    """Equal as multisets (doubles compared to six places)."""

    def norm(df):
        rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*a.columns).collect()]
        return sorted(rows, key=repr)

    return norm(a) == norm(b)


def test_streams_match_batch_across_restarts(spark, odd_dir):
    folder, parts = delivery_folder(odd_dir)
    pq.write_table(parts[0][1], parts[0][0])
    first = jobs.stream_region_clean(spark, folder).count()
    jobs.stream_store_daily_totals(spark, folder)
    for path, table in parts[1:]:
        pq.write_table(table, path)
    region = jobs.stream_region_clean(spark, folder)
    totals = jobs.stream_store_daily_totals(spark, folder)

    expected = batch_region(spark, folder).select(*region.columns)
    assert first < region.count()
    assert same_rows(region, expected)
    assert region.select("id").distinct().count() == region.count()

    batch_totals = (
        prepare.dedupe_ids(delivered_sales(spark, folder))
        .withColumn("unit_sales", F.when(F.col("unit_sales") < 0, 0.0).otherwise(F.col("unit_sales")))
        .groupBy("store_nbr", "date")
        .agg(F.coalesce(F.sum("unit_sales"), F.lit(0.0)).alias("total_sales"), F.count(F.lit(1)).alias("n_rows"))
    )
    assert same_rows(totals, batch_totals)

    again = jobs.stream_region_clean(spark, folder)
    assert again.count() == region.count()


def test_upload_stream_matches_batch(spark, odd_dir):
    a = jobs.stream_ingest_upload(spark, odd_dir)
    b = ingest_german_upload(spark, odd_dir)
    assert same_rows(a, b)
    assert jobs.stream_ingest_upload(spark, odd_dir).count() == b.count()


def test_region_stream_on_single_file_folder(spark, sf0001):
    a = jobs.stream_region_clean(spark, sf0001)
    tables = Tables(spark, sf0001)
    b = prepare.clean_sales(prepare.filter_region(datasets.ingested_sales(spark, sf0001), tables.stores(), "Guayas")).select(*a.columns)
    assert same_rows(a, b)
