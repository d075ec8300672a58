"""Jobs over deliveries: CSV exports, and corrections of earlier rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.functions.cleaning import nan_to_null
from shelfcast.operators import prepare
from shelfcast.operators.versions import apply_delivery
from shelfcast.plans.outputs import write_table
from shelfcast.sources.deliveries import data_files, read_csv_folder
from shelfcast.sources.partitions import read_partitions
from shelfcast.sources.staging import complete_version, staged_path
from shelfcast.sources.tables import read_sales, table_path

SNAPSHOT_KEYS = ["date", "store_nbr", "item_nbr"]
SNAPSHOT_SCHEMA = "date date, store_nbr bigint, item_nbr bigint, id bigint, unit_sales double, onpromotion boolean, n_versions bigint"


def load_csv_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV folders store_item_sales, stores and products under
    ``folder`` into typed tables, and join them into one sales table."""
    base = staged_path(spark, "csv_deliveries", {"folder": folder})
    tables = {}
    for name, schema in (("store_item_sales", schemas.SALES_SCHEMA), ("stores", schemas.STORES_SCHEMA), ("products", schemas.PRODUCTS_SCHEMA)):
        rows = read_csv_folder(spark, f"{folder.rstrip('/')}/{name}", schema)
        if name == "store_item_sales":
            rows = prepare.dedupe_ids(rows.withColumn("unit_sales", nan_to_null("unit_sales")))
        tables[name] = write_table(rows, f"{base}/{name}")
    joined = prepare.attach_items(tables["store_item_sales"], tables["products"], ["family", "perishable"])
    joined = prepare.attach_stores(joined, tables["stores"], ["city", "state"])
    return joined.select(*schemas.SALES_COLUMNS, "family", "perishable", "city", "state")


def current_sales_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered value of every store, item and day, with the number of
    versions it has had; corrections replace the rows they correct.

    The snapshot is a table that later runs continue: only files that arrived
    since are merged, and only the months they touch are rewritten.  If a merged
    file has changed or gone, the snapshot is built anew.
    """
    table = table_path(data_dir, "store_item_sales")
    base = staged_path(spark, "sales_snapshot", {"table": table})
    files, log = data_files(spark, table), complete_version(spark, f"{base}/merged")
    merged = [tuple(r) for r in spark.read.parquet(log).select("file", "size", "modified", "snapshot").collect()] if log else []
    known = {r[:3] for r in merged}
    if not merged or not known <= set(files):
        known, snapshot = set(), staged_path(spark, "sales_snapshot", {"table": table, "files": files})
    else:
        snapshot = merged[0][3]
    new = [f for f in files if f not in known]
    if new:
        apply_delivery(read_sales(spark, [path for path, _, _ in new]), snapshot, SNAPSHOT_KEYS)
        record = spark.createDataFrame([(*f, snapshot) for f in files], "file string, size bigint, modified bigint, snapshot string")
        write_table(record.coalesce(1), f"{base}/merged")
    return read_partitions(spark, f"{snapshot}/current", SNAPSHOT_SCHEMA)
