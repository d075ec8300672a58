"""Streaming jobs over files that land in a delivery folder.

Each job reads new Parquet files of one table from the folder as they
arrive, keeps its progress (and any state) in a checkpoint under the shared
work folder, and writes to a table that later batch jobs read.  Runs use the
``availableNow`` trigger: process everything that has arrived, then stop; a
scheduler reruns them, and a rerun after a stop resumes from the checkpoint
without losing or repeating rows.

* ``stream_ingest_upload``: planner uploads -> standardised rows and a
  quarantine of unparseable dates (two exactly-once file sinks).
* ``stream_region_clean``: sales deliveries -> cleaned rows of one region's
  stores, one row per id even when copies arrive in different files.
* ``stream_store_daily_totals``: sales deliveries -> daily totals per store,
  each batch's new rows added to the month partitions they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.cleaning import clip_returns, nan_to_null
from shelfcast.operators import prepare
from shelfcast.operators.profile import sum_or_zero
from shelfcast.plans import datasets
from shelfcast.plans.preparation import standardize_upload, upload_quarantine, upload_rows
from shelfcast.session import checkpoint_root
from shelfcast.sources.partitions import read_partitions, replace_partitions, version_exists
from shelfcast.sources.staging import staged_path
from shelfcast.sources.tables import Tables

#: Streaming state of de-duplication and aggregation lives in RocksDB, which
#: keeps it on local disk (checkpointed to the shared folder) rather than in
#: executor memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

TOTALS_SCHEMA = "store_nbr bigint, date date, total_sales double, n_rows bigint"


def delivery_stream(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    """New files of ``table`` arriving in ``folder``: ``<table>*.parquet``, each a file or a folder of part files."""
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def stream_base(spark: SparkSession, job: str, folder: str, params: dict) -> str:
    """Checkpoint and output folder of a streaming job on one delivery
    folder.  Keyed by the folder itself, not its contents, so new files are
    picked up by the same checkpoint."""
    return staged_path(spark, job, {"folder": folder, "params": params})


def _run(writer, name: str) -> None:
    query = writer.queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job {name} failed: {error}")


def _prepare_state(spark: SparkSession) -> None:
    """RocksDB state with changelog checkpointing: each micro-batch commits
    only the state changes it made instead of a snapshot of all state."""
    checkpoint_root(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def stream_ingest_upload(
    spark: SparkSession, data_dir: str, start: str = datasets.QUARTER_START, end: str = datasets.QUARTER_END
) -> DataFrame:
    """Standardise planner uploads as they arrive, quarantining rows whose
    date does not parse; the final table equals the batch ingest."""
    _prepare_state(spark)
    base = stream_base(spark, "stream_upload", data_dir, {"start": start, "end": end})
    raw = delivery_stream(spark, data_dir, "filial_upload", schemas.UPLOAD_SCHEMA)
    parsed = standardize_upload(raw)
    _run(
        upload_rows(parsed, start, end).writeStream.format("parquet")
        .option("checkpointLocation", base + "/checkpoints/standard")
        .option("path", base + "/standard"),
        "upload_standard",
    )
    _run(
        upload_quarantine(parsed).writeStream.format("parquet")
        .option("checkpointLocation", base + "/checkpoints/quarantine")
        .option("path", base + "/quarantine"),
        "upload_quarantine",
    )
    return spark.read.schema(schemas.STANDARD_ROW_SCHEMA).parquet(base + "/standard")


def sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = delivery_stream(spark, data_dir, "store_item_sales", schemas.SALES_SCHEMA)
    return raw.withColumn("unit_sales", nan_to_null("unit_sales"))


def stream_region_clean(spark: SparkSession, data_dir: str, state: str = datasets.DEFAULT_STATE) -> DataFrame:
    """Cleaned rows of one state's stores, appended as deliveries arrive.

    The store filter is a stream-static semi-join; copies of an id are
    dropped by streaming de-duplication on id, so a copy arriving in a
    later file produces nothing.  No watermark is set: rows are kept
    however late they arrive, at the price of state holding every id seen.
    """
    _prepare_state(spark)
    stores = Tables(spark, data_dir).stores()
    base = stream_base(spark, "stream_region", data_dir, {"state": state})
    rows = prepare.clean_sales(prepare.filter_region(sales_stream(spark, data_dir), stores, state))
    deduped = rows.dropDuplicates(["id"]).select(*schemas.SALES_COLUMNS)
    _run(
        deduped.writeStream.format("parquet")
        .option("checkpointLocation", base + "/checkpoints/rows")
        .option("path", base + "/rows"),
        "region_clean",
    )
    return spark.read.schema(schemas.SALES_SCHEMA).parquet(base + "/rows")


def add_to_totals(path: str):
    """foreachBatch body: add a batch of new (de-duplicated) rows to the
    daily totals, rewriting only the months the batch touches.

    A batch's months become a version of the table that carries the batch id
    and counts only once it is complete (see
    :mod:`shelfcast.sources.partitions`).  A batch that is replayed after a
    failure finds its version and does nothing, or makes it from the same
    earlier totals, so every row counts exactly once.  The month list brought
    to the driver is bounded by the calendar.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if version_exists(spark, path, batch_id):
            return
        sums = (
            batch.withColumn("unit_sales", clip_returns("unit_sales"))
            .groupBy("store_nbr", "date")
            .agg(sum_or_zero("unit_sales").alias("total_sales"), F.count(F.lit(1)).alias("n_rows"))
            .persist()  # the two actions below would each repeat the de-duplication
        )
        try:
            month = F.date_format("date", "yyyy-MM")
            months = [r[0] for r in sums.select(month).distinct().collect()]
            if months:
                merged = read_partitions(spark, path, TOTALS_SCHEMA, months).unionByName(sums).groupBy("store_nbr", "date")
                merged = merged.agg(F.sum("total_sales").alias("total_sales"), F.sum("n_rows").alias("n_rows"))
                replace_partitions(merged.withColumn("month", month), path, "month", order=batch_id)
        finally:
            sums.unpersist()

    return add


def stream_store_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per store, kept current as deliveries (late rows
    included) arrive; the final table equals the batch aggregate.

    Copies of an id are dropped by streaming de-duplication (the only state
    kept by Spark); every micro-batch then adds its new rows to the totals
    of the days it touches, rewriting just those months.
    """
    _prepare_state(spark)
    base = stream_base(spark, "stream_store_totals", data_dir, {})
    rows = sales_stream(spark, data_dir).dropDuplicates(["id"])
    _run(
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", base + "/checkpoints/totals")
        .foreachBatch(add_to_totals(base + "/totals")),
        "store_daily_totals",
    )
    return read_partitions(spark, base + "/totals", TOTALS_SCHEMA)
