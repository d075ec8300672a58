"""Stable shards by rendezvous hashing.

Every shard draws a number for every record, from a hash of the record's key and
the shard's number, and the least draw wins.  A draw follows an exponential
distribution whose rate is the shard's weight, so a shard wins in proportion to
its weight.  The draws of the other shards do not depend on a new one: records
move only into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table, unit_hash

SHARDS = 24
#: Parts of a shard whose rows are numbered side by side.
PARTS = 1024


def rendezvous_shard(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """The shard, from 0, of the record with these keys.

    Null keys count as a value of their own.  ``weights`` has one positive
    number for each shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    drawn = F.transform(F.array(*map(F.lit, map(float, weights))), lambda w, i: F.struct((-F.log(unit_hash(i, *keys)) / w).alias("draw"), i.alias("shard")))
    return F.array_min(drawn)["shard"]


def with_slots(df: DataFrame, shard: str, keys: Sequence[str], slot: str = "slot") -> DataFrame:
    """Add ``slot``: the row's place in its shard, from 0 without gaps.

    Each shard is cut into parts by a hash of ``keys``; a part starts where the
    parts before it end, so a shard of any size spreads over many tasks.  Only
    rows with equal keys, which may take each other's places, stay together.  A
    column named ``slot`` is replaced.
    """
    part = F.pmod(F.xxhash64(F.lit("part"), *keys), F.lit(PARTS))
    rows = df.select(F.struct(*[c for c in df.columns if c != slot]).alias("row"), F.col(shard).alias("shard"), F.struct(*keys).alias("key"), part.alias("part"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("shard", "part").agg(F.count("part").alias("n"))  # at most PARTS rows for each shard
    starts = sizes.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key"))
    return rows.join(starts, ["shard", "part"]).select("row.*", (F.col("start") + place - 1).alias(slot))


def shard_records(df: DataFrame, keys: Sequence[str], weights: Sequence[float], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add each row's shard and its place there.

    Rows with equal keys share a shard.  An empty table gives an empty one.
    Texts of any length are fine, since only the keys are hashed.  Columns named
    like the new ones are replaced, others pass through.
    """
    return with_slots(df.withColumn(shard, rendezvous_shard(keys, weights)), shard, keys, slot)


def document_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """The shard of every document, and the one it would have with one shard more."""
    docs = read_table(spark, data_dir, "documents")
    described = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(["doc_id"], [1.0] * (shards + 1)).alias("grown_shard"),
    )
    placed = shard_records(described, ["doc_id"], [1.0] * shards)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
