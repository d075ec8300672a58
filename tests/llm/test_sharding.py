"""Shards: stable places, gapless slots, sizes by weight."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.sharding import document_shards, rendezvous_shard, shard_records


def assigned(spark, n, weights):
    return {r[0]: r[1] for r in spark.range(n).select("id", rendezvous_shard(["id"], weights)).collect()}


def test_one_more_shard_takes_rows_only_into_itself(spark):
    before, after = assigned(spark, 20_000, [1.0] * 7), assigned(spark, 20_000, [1.0] * 8)
    moved = {k for k in before if before[k] != after[k]}
    assert all(after[k] == 7 for k in moved)
    assert abs(len(moved) - 2500) < 250


def test_sizes_follow_the_weights(spark):
    sizes = Counter(assigned(spark, 40_000, [1.0, 2.0, 5.0]).values())
    assert [round(sizes[i] / 5000) for i in range(3)] == [1, 2, 5]
    with pytest.raises(ValueError):
        rendezvous_shard(["id"], [1.0, 0.0])


def test_slots_are_gapless_and_odd_rows_pass_through(spark):
    """Made-up rows: null keys, repeated rows, and columns named like those that the operator adds or uses."""
    rows = [(None, "a", 7, "x"), (None, "a", 7, "x"), (1, None, 8, "y"), *[(i % 300, str(i), i, "z") for i in range(3000)]]
    df = spark.createDataFrame(rows, "doc_id long, part string, slot long, row string")
    found = shard_records(df, ["doc_id"], [1.0] * 4)
    assert found.columns == ["doc_id", "part", "row", "shard", "slot"]
    rows = found.collect()
    assert len(rows) == 3003
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(len({r["shard"] for r in rows if r["doc_id"] == k}) == 1 for k in (None, 1, 2))
    assert shard_records(df.limit(0), ["doc_id"], [1.0]).count() == 0


def test_document_shards(spark, tmp_path):
    rows = [(1, "ab\n"), (2, None), (3, ""), (4, "é" * 100_000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in document_shards(spark, str(tmp_path)).collect()}
    for doc_id, text in rows:
        data = (text or "").encode()
        assert (found[doc_id]["size"], found[doc_id]["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        assert found[doc_id]["grown_shard"] in (found[doc_id]["shard"], 24)


def test_shards_do_not_depend_on_the_layout_of_the_input(spark):
    df = spark.range(5000).withColumn("text", F.col("id").cast("string"))
    one = shard_records(df.repartition(7), ["id"], [1.0] * 5).select("id", "shard", "slot")
    two = shard_records(df.repartition(3), ["id"], [1.0] * 5).select("id", "shard", "slot")
    assert one.exceptAll(two).count() == 0
