"""Declared schemas of the source tables and the standard column names."""

from __future__ import annotations

from pyspark.sql import types as T

SALES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("item_nbr", T.LongType()),
        T.StructField("unit_sales", T.DoubleType()),
        T.StructField("onpromotion", T.BooleanType()),
    ]
)

STORES_SCHEMA = T.StructType(
    [
        T.StructField("store_nbr", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("item_nbr", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("class", T.IntegerType()),
        T.StructField("perishable", T.IntegerType()),
    ]
)

#: Planner upload as delivered: German headers, dates still text.
UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("datum", T.StringType()),
        T.StructField("filialnr", T.LongType()),
        T.StructField("artikelnr", T.LongType()),
        T.StructField("stueckzahlen", T.DoubleType()),
        T.StructField("aktion", T.BooleanType()),
        T.StructField("familie", T.StringType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("level", T.StringType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("item_nbr", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("n_days", T.IntegerType()),
        T.StructField("min_days", T.IntegerType()),
        T.StructField("show_actual", T.BooleanType()),
    ]
)

#: Standard columns of a cleaned sales row (with and without the row id).
SALES_COLUMNS = ["id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"]
PREPARED_COLUMNS = SALES_COLUMNS + ["family"]
STANDARD_ROW_COLUMNS = ["date", "store_nbr", "item_nbr", "unit_sales", "onpromotion", "family"]

#: Header aliases seen in planner uploads (lower-cased, trimmed) mapped to the
#: standard column names.
HEADER_ALIASES = {
    "datum": "date",
    "filialnr": "store_nbr",
    "filialnr.": "store_nbr",
    "artikelnr": "item_nbr",
    "artikelnr.": "item_nbr",
    "stueckzahlen": "unit_sales",
    "stückzahlen": "unit_sales",
    "aktion": "onpromotion",
    "familie": "family",
}

#: A standardised sales row without an id (as in a planner upload).
STANDARD_ROW_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("item_nbr", T.LongType()),
        T.StructField("unit_sales", T.DoubleType()),
        T.StructField("onpromotion", T.BooleanType()),
        T.StructField("family", T.StringType()),
    ]
)
