"""Readers for the sales fact and its dimension tables.

Every reader selects columns by name against a declared schema, so a source
with extra or reordered columns still yields the standard layout.  Parquet
is the native format; CSV exports (as delivered by the chain's systems) are
read as text and cast by header name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _is_csv(path: str) -> bool:
    return path.lower().endswith((".csv", ".csv.gz"))


def read_declared(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read ``path`` (or several Parquet files) and return exactly the columns of ``schema``, by name.

    Parquet resolves the declared columns by name (and prunes the rest at the
    scan).  CSV is read with its header as text and each declared column is
    cast from the header column of the same name, so column order in the file
    never matters.  Missing columns raise instead of silently reading nulls.
    """
    if isinstance(path, str) and _is_csv(path):
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        missing = [f.name for f in schema.fields if f.name not in raw.columns]
        if missing:
            raise ValueError(f"{path}: missing columns {missing}")
        return raw.select(
            *[
                (F.to_date(F.col(f.name)) if isinstance(f.dataType, T.DateType) else F.col(f.name).cast(f.dataType)).alias(f.name)
                for f in schema.fields
            ]
        )
    df = spark.read.parquet(*([path] if isinstance(path, str) else path))
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sales(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The raw sales fact with declared types; NaN sales become null."""
    df = read_declared(spark, path, schemas.SALES_SCHEMA)
    return df.withColumn(
        "unit_sales", F.when(F.isnan("unit_sales"), F.lit(None)).otherwise(F.col("unit_sales"))
    )


def read_stores(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.STORES_SCHEMA)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.PRODUCTS_SCHEMA)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.REQUESTS_SCHEMA)


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a small lookup table with whatever types it carries.

    Parquet keeps its own types; CSV is read with type inference, which is
    acceptable only for small lookup tables such as the oil price list.
    """
    if _is_csv(path):
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    return spark.read.parquet(path)


class Tables:
    """Typed access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def sales(self) -> DataFrame:
        return read_sales(self.spark, self.path("store_item_sales"))

    def stores(self) -> DataFrame:
        return read_stores(self.spark, self.path("stores"))

    def products(self) -> DataFrame:
        return read_products(self.spark, self.path("products"))

    def oil(self) -> DataFrame:
        return read_inferred(self.spark, self.path("oil_prices"))

    def upload_raw(self) -> DataFrame:
        return self.spark.read.parquet(self.path("filial_upload"))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("forecast_requests"))
