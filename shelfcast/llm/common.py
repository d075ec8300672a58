"""Shared steps: stored intermediate tables, running totals and components."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.session import work_root
from shelfcast.sources.tables import table_path

#: A word is a run of characters other than blank, tab, newline, vertical tab, form feed and return.
SPACES = " \t\n\x0b\x0c\r"
ROWS_PER_BLOCK = 10_000
#: Rows that Spark hands to Python at a time.  Texts can be long, so many of them need much memory in both processes.
ROWS_PER_BATCH = 1_000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Bytes that a task gathers before it writes them to an intermediate table.
ROW_GROUP = 16 << 20


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's batches for Python to ROWS_PER_BATCH, unless they are smaller."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= ROWS_PER_BATCH:
        spark.conf.set(BATCH_SETTING, str(ROWS_PER_BATCH))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared work folder that no other run uses."""
    return f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The result survives lost executors, is computed once however often it is
    used, and has a known size, by which Spark decides whether to broadcast it.
    """
    bound_batches(df.sparkSession)
    path = new_folder(df.sparkSession, name)
    df.write.option("parquet.block.size", ROW_GROUP).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@lru_cache(maxsize=1)
def worker_table(make: Callable[[str], object], path: str):
    """``make(path)``, kept for a worker's later tasks.

    A worker holds one such table at a time.  Tasks that need none, but much
    memory, call :func:`release_memory` first.
    """
    return make(path)


def release_memory() -> None:
    """Drop a worker's table, and return to the system what the worker has freed.

    Spark keeps idle workers for later tasks, and what they hold counts as memory
    of the executor while other steps run.
    """
    worker_table.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def split_words(text: Column) -> Column:
    solid = F.btrim(text, F.lit(SPACES))
    return F.when(solid == "", F.array().cast("array<string>")).otherwise(F.split(solid, "[ \t-\r]+"))


def unit_hash(*columns: Column | str) -> Column:
    """A repeatable number in (0, 1) for each row."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12).cast("double") + 0.5) / F.lit(float(2**52))


def running_total(df: DataFrame, group: list[str], position: str, order: list[str], amount: str) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over earlier rows of the same group.

    ``position`` lies in [0, 1) and rises with ``order``.  Every group is cut
    into blocks of ``position`` by its own number of rows, so that a group of any
    size spreads over many tasks and small groups have one block; a block starts
    from the total of the blocks before it.
    """
    keys = [*group, "block"]
    named = {k: f"of_{k}" for k in keys}
    blocks = df.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_BLOCK).alias("blocks")).withColumnsRenamed(named)
    df = df.join(stored(blocks, "group-blocks"), [F.col(k).eqNullSafe(F.col(named[k])) for k in group])
    df = df.withColumn("block", F.floor(F.col(position) * F.col("blocks")).cast("long")).drop("blocks", *[named[k] for k in group])
    earlier = Window.partitionBy(*[named[k] for k in group]).orderBy("of_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys).agg(F.sum(amount).alias("block_total")).withColumnsRenamed(named)
    sums = stored(sums.withColumn("blocks_before", F.coalesce(F.sum("block_total").over(earlier), F.lit(0))), "block-totals")
    joined = df.join(sums, [F.col(k).eqNullSafe(F.col(named[k])) for k in keys]).drop(*named.values())
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn("before", F.col("blocks_before") + F.coalesce(F.sum(amount).over(within), F.lit(0)))


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (columns a and b), as (node, component).

    Every round points each node's larger neighbours, then its smaller ones, at
    the least of them.  A node with many links is split by the join, since only
    minima are grouped.  Rounds grow with the logarithm of the longest path.
    """

    def to_least(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        moved = both.join(least, F.col("a") == F.col("n"))
        kept = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger else moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = least.select(F.col("n").alias("a"), F.col("m").alias("b"))
        return kept.union(own).where("a > b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, state = stored(edges, "links"), None
    while True:
        edges = stored(to_least(to_least(edges, True), False), "components")
        now = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
