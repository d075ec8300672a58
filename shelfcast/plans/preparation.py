"""Jobs that load, validate and prepare the sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.cleaning import nan_to_null
from shelfcast.functions.dates import parse_iso_day
from shelfcast.operators import prepare
from shelfcast.operators.broadcast import sized_broadcast
from shelfcast.plans import datasets
from shelfcast.plans.outputs import output_path, write_table
from shelfcast.sources.tables import Tables


def ingest_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sales fact under its declared schema, one row per id.

    Values are copied unchanged (NaN sales become null); rows that share a
    store, item and day under different ids are all kept.
    """
    return datasets.ingested_sales(spark, data_dir)


def build_region_dataset(
    spark: SparkSession, data_dir: str, state: str = datasets.DEFAULT_STATE, k: int = datasets.DEFAULT_TOP_K
) -> DataFrame:
    """Stage the one-region working set: the state's stores, cleaned, with
    family, kept to the k families with most catalogue items; all dates."""
    return datasets.region_dataset(spark, data_dir, state, k)


def cut_quarter_dataset(
    spark: SparkSession,
    data_dir: str,
    start: str = datasets.QUARTER_START,
    end: str = datasets.QUARTER_END,
) -> DataFrame:
    """Reload the staged region table and stage the modelling quarter
    (both ends included) as its own table."""
    return datasets.prepared_quarter(spark, data_dir, start, end)


def sample_region_rows(
    spark: SparkSession, data_dir: str, n: int | None = 300_000, seed: int = 42, state: str = datasets.DEFAULT_STATE
) -> DataFrame:
    """A seeded sample of exactly min(n, rows) cleaned region rows, drawn
    before any family filter; the draw depends only on seed and ids."""
    tables = Tables(spark, data_dir)
    population = prepare.clean_sales(prepare.filter_region(datasets.ingested_sales(spark, data_dir), tables.stores(), state))
    return prepare.sample_exact(population, "id", n, seed).select(*schemas.SALES_COLUMNS)


def top_families(spark: SparkSession, data_dir: str, k: int = datasets.DEFAULT_TOP_K) -> DataFrame:
    """The k families with the most distinct catalogue items, ranked."""
    return prepare.top_families(Tables(spark, data_dir).products(), k).select("family", "n_items", "rank")


def region_store_list(spark: SparkSession, data_dir: str, state: str = datasets.DEFAULT_STATE) -> DataFrame:
    """Stores of one state with their attributes, by store number."""
    stores = Tables(spark, data_dir).stores()
    return (
        stores.where(F.col("state") == F.lit(state))
        .select("store_nbr", "city", "type", "cluster")
        .orderBy("store_nbr")
    )


def enrich_region_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region rows with class and perishable (by item) and city, type and
    cluster (by store); unmatched rows keep null attributes."""
    tables = Tables(spark, data_dir)
    region = datasets.region_dataset(spark, data_dir)
    with_items = prepare.attach_items(region, tables.products(), ["family", "class", "perishable"])
    enriched = prepare.attach_stores(with_items, tables.stores(), ["city", "type", "cluster"])
    return enriched.select(
        *schemas.PREPARED_COLUMNS, "class", "perishable", "city", "type", "cluster"
    )


def standardize_upload(raw: DataFrame) -> DataFrame:
    """Map upload headers to standard names and type the columns.

    Headers are normalised before any column is read; the date stays text
    here (``date_text``) and is parsed strictly into ``date``.
    """
    named = prepare.normalize_columns(raw, schemas.HEADER_ALIASES)
    typed = named.select(
        F.col("date").cast("string").alias("date_text"),
        F.col("store_nbr").cast("long"),
        F.col("item_nbr").cast("long"),
        F.col("unit_sales").cast("double"),
        F.col("onpromotion").cast("boolean"),
        F.col("family").cast("string"),
    )
    return typed.withColumn("date", parse_iso_day("date_text"))


def upload_rows(parsed: DataFrame, start: str, end: str) -> DataFrame:
    in_range = (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") <= F.lit(end).cast("date"))
    return parsed.where(F.col("date").isNotNull() & in_range).select(*schemas.STANDARD_ROW_COLUMNS)


def upload_quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("date").isNull()).select(
        "date_text", "store_nbr", "item_nbr", "unit_sales", "onpromotion", "family"
    )


def ingest_german_upload(
    spark: SparkSession, data_dir: str, start: str = datasets.QUARTER_START, end: str = datasets.QUARTER_END
) -> DataFrame:
    """Standardise a planner upload: headers mapped, dates parsed strictly,
    unparseable rows written to a quarantine table with their raw text, rows
    inside [start, end] written to the standardised table (repeats kept)."""
    tables = Tables(spark, data_dir)
    parsed = standardize_upload(tables.upload_raw())
    base = output_path(spark, "upload", data_dir, ["filial_upload"], {"start": start, "end": end})
    write_table(upload_quarantine(parsed), base + "/quarantine")
    return write_table(upload_rows(parsed, start, end), base + "/standard")


def union_sales_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared quarter and the standardised upload as one table, by
    column name, duplicates kept, tagged with their source."""
    quarter = datasets.prepared_quarter(spark, data_dir).select(*schemas.STANDARD_ROW_COLUMNS)
    upload = ingest_german_upload(spark, data_dir)
    return prepare.union_batches(
        [quarter.withColumn("source", F.lit("sales")), upload.withColumn("source", F.lit("upload"))]
    )


def compare_sources(sales: DataFrame, upload: DataFrame) -> DataFrame:
    """Whether both tables hold the same set of distinct sales for each date, store and item.

    Rows are counted per value first, so repeated rows cost nothing and no set
    is gathered: the sets are equal if every value occurs on both sides.
    """
    keys = ["date", "store_nbr", "item_nbr"]
    amount = nan_to_null("unit_sales").alias("amount")
    sides = [df.select(*keys, amount, F.lit(sold).alias("sold")) for df, sold in ((sales, True), (upload, False))]
    values = sides[0].unionByName(sides[1]).groupBy(*keys, "amount").agg(
        F.count_if("sold").alias("n_sales"), F.count_if(~F.col("sold")).alias("n_upload")
    )
    shared = F.bool_and((F.col("n_sales") > 0) & (F.col("n_upload") > 0)).alias("shared")
    found = values.groupBy(*keys).agg(F.sum("n_sales").alias("n_sales"), F.sum("n_upload").alias("n_upload"), shared)
    status = F.when(F.col("n_upload") == 0, "only_sales").when(F.col("n_sales") == 0, "only_upload")
    return found.select(*keys, "n_sales", "n_upload", status.when(F.col("shared"), "equal").otherwise("different").alias("status"))


def reconcile_planner_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, additional and changed sales of the planner upload against the
    prepared quarter, to be looked at before the two are combined."""
    return compare_sources(datasets.prepared_quarter(spark, data_dir), ingest_german_upload(spark, data_dir))


def validate_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store, item and day keys delivered under more than one id.

    Copies of an id share its key, so one exchange by key serves to count each
    id once and to group them.
    """
    keys = ["date", "store_nbr", "item_nbr"]
    sales = prepare.spread(Tables(spark, data_dir).sales().drop("onpromotion"), keys).dropDuplicates([*keys, "id"])
    return (
        sales.groupBy(*keys)
        .agg(
            F.count("id").alias("n_ids"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count_distinct("unit_sales").alias("n_sales_values"),
        )
        .where(F.col("n_ids") >= 2)
    )


#: Request levels the forecast service answers.
REQUEST_LEVELS = ["store", "family", "item"]


def request_checks(requests: DataFrame, stores: DataFrame, start: str, end: str) -> DataFrame:
    """First broken rule of every request (null when it is valid)."""
    known = sized_broadcast(stores.select("store_nbr").distinct().withColumn("_known", F.lit(True)))
    r = requests.join(known, "store_nbr", "left")
    level = F.col("level")
    reason = (
        F.when(~level.isin(REQUEST_LEVELS) | level.isNull(), "unknown_level")
        .when(F.col("_known").isNull(), "unknown_store")
        .when((level == "family") & F.col("family").isNull(), "missing_family")
        .when((level == "item") & F.col("item_nbr").isNull(), "missing_item")
        .when((level == "item") & (F.col("min_days").isNull() | ~F.col("min_days").between(5, 60)), "bad_min_days")
        .when(F.col("n_days").isNull() | ~F.col("n_days").between(1, 30), "bad_n_days")
        .when(
            F.col("start_date").isNull()
            | (F.col("start_date") < F.lit(start).cast("date"))
            | (F.col("start_date") > F.lit(end).cast("date")),
            "start_outside_quarter",
        )
    )
    return r.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_known")


def checked_requests(
    spark: SparkSession, data_dir: str, start: str = datasets.QUARTER_START, end: str = datasets.QUARTER_END
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return request_checks(tables.requests(), tables.stores(), start, end)


def validate_forecast_requests(
    spark: SparkSession, data_dir: str, start: str = datasets.QUARTER_START, end: str = datasets.QUARTER_END
) -> DataFrame:
    """Valid flag and first broken rule per request; invalid requests are
    written with their reason to a rejection table."""
    checked = checked_requests(spark, data_dir, start, end)
    path = output_path(spark, "request_rejections", data_dir, ["forecast_requests", "stores"], {"start": start, "end": end})
    write_table(checked.where(~F.col("valid")), path)
    return checked.select("request_id", "valid", "reason")
