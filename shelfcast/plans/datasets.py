"""The staged working sets every job starts from.

``ingested_sales``
    the sales fact under its declared schema, one row per delivered id,
    values unchanged.  Each file is sorted by date, so the Parquet row-group
    statistics let later date filters skip most of the data.
``region_dataset``
    the delivered fact of one state's stores, cleaned, with product family,
    kept to the top-k catalogue families.  The fact is filtered first, so
    only rows that stay are shuffled to keep each id once.
``prepared_quarter``
    the region dataset cut to one quarter (the modelling period), staged as
    its own table by a job that reloads the region table.

Each is built once per set of inputs and parameters and reloaded afterwards
(see :func:`shelfcast.sources.staging.stage_once`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import prepare
from shelfcast.sources.staging import stage_once
from shelfcast.sources.tables import Tables

DEFAULT_STATE = "Guayas"
DEFAULT_TOP_K = 3
QUARTER_START = "2014-01-01"
QUARTER_END = "2014-03-31"
TEST_START = "2014-03-01"
HISTORY_CUTOFF = "2017-07-01"


def dedupe_and_cluster(df: DataFrame) -> DataFrame:
    """One row per id, each output file sorted by date.

    The de-duplication is one hash exchange on id (ids are near-unique, so
    it spreads evenly however skewed stores or days are, and there is nothing
    to combine before it).  Sorting inside
    each partition by (date, store, item) gives every Parquet row group a
    narrow date range, so later date predicates skip most row groups.
    """
    return prepare.dedupe_ids(prepare.spread(df, ["id"])).sortWithinPartitions("date", "store_nbr", "item_nbr")


def ingested_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return stage_once(
        spark,
        "ingested_sales",
        [tables.path("store_item_sales")],
        {"version": 1},
        lambda: dedupe_and_cluster(tables.sales()),
    )


def build_region(
    sales: DataFrame, stores: DataFrame, products: DataFrame, state: str = DEFAULT_STATE, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Region, family and top-k filter, one row per id, and cleaning.

    Copies of an id are identical, so the filters keep all of them or none.
    """
    region = prepare.filter_region(sales, stores, state)
    with_family = prepare.keep_top_families(region, products, k)
    cleaned = prepare.clean_sales(dedupe_and_cluster(with_family))
    return cleaned.select("id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion", "family")


def region_dataset(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE, k: int = DEFAULT_TOP_K
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return stage_once(
        spark,
        "region_dataset",
        [tables.path(n) for n in ("store_item_sales", "stores", "products")],
        {"state": state, "k": k, "version": 1},
        lambda: build_region(tables.sales(), tables.stores(), tables.products(), state, k),
    )


def prepared_quarter(
    spark: SparkSession,
    data_dir: str,
    start: str = QUARTER_START,
    end: str = QUARTER_END,
    state: str = DEFAULT_STATE,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return stage_once(
        spark,
        "prepared_quarter",
        [tables.path(n) for n in ("store_item_sales", "stores", "products")],
        {"start": start, "end": end, "state": state, "k": k, "version": 1},
        lambda: prepare.filter_dates(region_dataset(spark, data_dir, state, k), start, end),
    )


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole de-duplicated fact, cleaned (flags filled, returns at 0)."""
    return prepare.clean_sales(ingested_sales(spark, data_dir))
