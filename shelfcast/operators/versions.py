"""Corrected rows: keep the latest delivered version of each key.

Deliveries are merged into a table of all versions, one row per id, from which
the current rows follow.  Merging is a union of ids, so deliveries give the same
table in whatever order, and however often, they are applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.prepare import ROWS_PER_TASK
from shelfcast.sources.partitions import read_partitions, replace_partitions


def deal_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` in tasks of bounded size along the order of ``keys``, all rows of a key in one task.

    Grouping by the keys then needs no other exchange, and with the date first
    a task holds few months, so it writes few files.
    """
    return rows.repartitionByRange(max(1, -(-rows.count() // ROWS_PER_TASK)), *keys)


def current_versions(versions: DataFrame, keys: Sequence[str], id: str = "id", count: str = "n_versions") -> DataFrame:
    """Per key the row with the largest id, nulls included, and how many ids it has had.

    ``versions`` holds each id once.  A key's versions are combined one by one, so
    one that is corrected very often takes no more memory than others.
    """
    values = [c for c in versions.columns if c not in keys]
    grouped = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), id).alias("_current"), F.count(id).alias(count))
    return grouped.select(*keys, *[F.col(f"_current.{c}").alias(c) for c in values], count)


def apply_delivery(delivery: DataFrame, path: str, keys: Sequence[str], date: str = "date", id: str = "id") -> list[str]:
    """Merge a delivery into the tables ``versions`` and ``current`` under ``path``.

    Only the months that the delivery touches are rewritten; they are returned.
    A merge that was stopped is completed by applying the delivery again.
    Copies of an id are identical, so they have one key too, and every row is
    shuffled once for each of the two tables.
    """
    spark = delivery.sparkSession
    month = F.date_format(date, "yyyy-MM")
    months = sorted(r[0] for r in delivery.select(month.alias("month")).distinct().collect())  # bounded by the calendar
    if months:
        known = read_partitions(spark, f"{path}/versions", delivery.schema, months)
        order = [date, *[k for k in keys if k != date]]
        versions = deal_by_key(known.unionByName(delivery), order).dropDuplicates([*order, id])
        replace_partitions(versions.withColumn("month", month), f"{path}/versions", "month", dealt=True)
        merged = read_partitions(spark, f"{path}/versions", delivery.schema, months)
        current = current_versions(deal_by_key(merged, order), keys, id)
        replace_partitions(current.withColumn("month", month), f"{path}/current", "month", dealt=True)
    return months
