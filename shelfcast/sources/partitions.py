"""Tables whose partitions are replaced as deliveries change them.

Every write makes a new version that holds only the partitions it replaces.  A
version counts once its write has finished, and readers take each partition from
the newest one that has it.  So a job that is stopped half-way changes nothing,
and no partition is missing at any time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfcast.sources.staging import _hadoop_path


def version_exists(spark: SparkSession, path: str, order: int) -> bool:
    """Whether a finished version was written with this ``order``."""
    fs, pattern = _hadoop_path(spark, f"{path}/{order:020d}-*/_SUCCESS")
    return bool(fs.globStatus(pattern))


def replace_partitions(df: DataFrame, path: str, by: str, order: int | None = None, dealt: bool = False) -> None:
    """Write the rows of ``df`` in place of the partitions (values of ``by``) that occur in it.

    Versions with a higher ``order`` win; by default that is the time.  Each
    partition is written in files of the session's advisory partition size, or
    as the tasks hold it if the rows are already ``dealt`` out by it.
    """
    target = f"{path}/{time.time_ns() if order is None else order:020d}-{uuid.uuid4().hex[:8]}"
    (df if dealt else df.hint("rebalance", by)).write.partitionBy(by).parquet(target)


def partition_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that holds each partition now."""
    fs, pattern = _hadoop_path(spark, f"{path}/*/_SUCCESS")
    found = {}
    for finished in sorted(str(f.getPath().getParent()) for f in fs.globStatus(pattern) or []):
        _, version = _hadoop_path(spark, finished)
        for entry in fs.listStatus(version):
            _, equals, value = entry.getPath().getName().partition("=")
            if equals:
                found[value] = str(entry.getPath())
    return found


def read_partitions(spark: SparkSession, path: str, schema: T.StructType | str, values: Iterable[str] | None = None) -> DataFrame:
    """The current rows of all partitions, or of those in ``values``, without the partition column."""
    folders = partition_folders(spark, path)
    chosen = list(folders.values()) if values is None else [folders[v] for v in sorted(set(values)) if v in folders]
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)
