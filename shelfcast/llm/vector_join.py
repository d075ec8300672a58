"""Near-duplicate vectors: all pairs whose cosine reaches a threshold.

Unit vectors with cosine c are sqrt(2 - 2c) apart.  After a rotation that spreads
differences evenly, the coordinates are split into blocks.  A pair within the
distance has at least one block whose squared distance is within the block's
share of it, so joining each block by range finds every pair.  The pairs found
are then verified in full.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import components, read_table, stored

COSINE = 0.95
BLOCKS = 4
#: Vectors of a range that one task compares; larger ranges are cut into parts that meet in pairs.
VECTORS_PER_TASK = 40_000
ROWS_PER_STEP = 500


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def unit_vectors(vectors: pa.Array, size: int) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def block_edges(size: int, blocks: int) -> np.ndarray:
    return np.linspace(0, size, min(blocks, size) + 1).astype(int)


def block_shares(size: int, blocks: int, cosine: float) -> np.ndarray:
    """The part of the squared distance that each block may have, by its number of coordinates."""
    return (2 - 2 * cosine) * np.diff(block_edges(size, blocks)) / size * (1 + 1e-9)


def link_range(unit: np.ndarray, home: np.ndarray, part: np.ndarray, copies: np.ndarray, crossing: bool, block: int, cosine: float, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that belong to one block of one range: how many each vector has, and a group for each.

    Every pair is counted once over all ranges: in the first block that is
    within its share, where at least one of the two is at home.  With
    ``crossing``, only pairs from different parts count.
    """
    size = unit.shape[1]
    x, edges, shares = unit @ rotation(size), block_edges(size, blocks), block_shares(size, blocks, cosine)
    low = x[:, edges[block] : edges[block + 1]].astype(np.float32)
    half = (low * low).sum(axis=1, keepdims=True) / 2
    ones = np.ones_like(half)
    left, right = np.hstack([low, -half, ones]), np.hstack([low, ones, -half])  # their product is half the squared distance below zero
    counts, label = np.zeros(len(x), np.int64), np.arange(len(x))
    for first in range(0, len(x), ROWS_PER_STEP):
        a = slice(first, first + ROWS_PER_STEP)
        near = left[a] @ right[first:].T >= -(shares[block] + 1e-5) / 2
        i, j = np.divmod(np.flatnonzero(near), near.shape[1])
        i, j = i + first, j + first
        keep = (i < j) & (home[i] | home[j])
        if crossing:
            keep &= part[i] != part[j]
        i, j = i[keep], j[keep]
        for at in range(0, len(i), 100_000):
            p, q = i[at : at + 100_000], j[at : at + 100_000]
            exact = np.einsum("ij,ij->i", unit[p], unit[q]) >= cosine
            p, q = p[exact], q[exact]
            gaps = np.add.reduceat((x[p] - x[q]) ** 2, edges[:-1], axis=1) if len(p) else np.zeros((0, len(shares)))
            own = np.argmax(gaps <= shares, axis=1) == block
            p, q = p[own], q[own]
            np.add.at(counts, p, copies[q])
            np.add.at(counts, q, copies[p])
            while len(p) and (label[p] != label[q]).any():  # spread the least label along the links
                least = np.minimum(label[p], label[q])
                np.minimum.at(label, label[p], least)
                np.minimum.at(label, label[q], least)
                label = label[label]
    while (label != label[label]).any():
        label = label[label]
    return counts, label


def near_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE, blocks: int = BLOCKS) -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_links``, ``component_id`` and ``kept``.

    A vector that is null, empty or zero, or holds a null, NaN or infinite
    component, has no links.  Vectors of different lengths are never linked.
    Equal vectors are linked, and compared with others once.  Other columns are
    not read.
    """
    rows = df.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    distinct = rows.where(usable).groupBy("vector").agg(F.min("key").alias("head"), F.count("vector").alias("copies"))
    distinct = stored(distinct.withColumn("size", F.size("vector")), "distinct-vectors")

    def deal(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                chosen = batch.take(pa.array(np.flatnonzero(sizes == size)))
                x = unit_vectors(chosen.column("vector"), int(size)) @ rotation(int(size))
                reaches = np.sqrt(block_shares(int(size), blocks, cosine)) * 1.01 + 1e-6
                for block, (at, reach) in enumerate(zip(block_edges(int(size), blocks), reaches)):
                    width = 2 * reach
                    cell = np.floor(x[:, at] / width).astype(np.int64)
                    visits = np.flatnonzero((cell + 1) * width - x[:, at] <= reach)
                    for members, step in ((np.arange(len(x)), 0), (visits, 1)):
                        n, took = len(members), chosen.take(pa.array(members))
                        columns = [took.column("head"), took.column("copies"), took.column("size"), took.column("vector").cast(pa.list_(pa.float64())),
                                   pa.array(np.full(n, block, np.int64)), pa.array(cell[members] + step), pa.array(np.full(n, step == 0))]
                        yield pa.RecordBatch.from_arrays(columns, ["head", "copies", "size", "vector", "block", "cell", "home"])

    dealt = distinct.mapInArrow(deal, "head long, copies long, size int, vector array<double>, block long, cell long, home boolean")
    place = ["size", "block", "cell"]
    parts = F.ceil(F.count("head") * 2 / VECTORS_PER_TASK).cast("int")
    sizes = stored(dealt.groupBy(*place).agg(F.when(F.count("head") <= VECTORS_PER_TASK, 1).otherwise(parts).alias("parts")), "range-sizes")
    dealt = dealt.join(sizes, place).withColumn("part", F.pmod(F.xxhash64("head"), F.col("parts")).cast("int"))
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, "part").alias("p"), F.greatest(p, "part").alias("q")))
    dealt = dealt.withColumn("pair", F.explode(meets))

    def search(table: pa.Table) -> pa.Table:
        heads, table = table.column("head").to_numpy(), table.combine_chunks()
        x = unit_vectors(table.column("vector").chunk(0), table.column("size")[0].as_py())
        numbers = [table.column(c).to_numpy() for c in ("home", "part", "copies")]
        pair = table.column("pair")[0].as_py()
        counts, label = link_range(x, *numbers, pair["p"] != pair["q"], table.column("block")[0].as_py(), cosine, blocks)
        linked = np.flatnonzero(counts)
        return pa.table({"head": heads[linked], "links": counts[linked], "to": heads[label[linked]]})

    links = stored(dealt.groupBy(*place, "pair").applyInArrow(search, "head long, links long, to long"), "vector-links")
    counts = links.groupBy("head").agg(F.sum("links").alias("links"))
    groups = components(links.select(F.col("head").alias("a"), F.col("to").alias("b")))
    found = distinct.join(counts, "head", "left").join(groups, F.col("head") == F.col("node"), "left")
    found = found.select(F.col("vector").alias("of_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "head").alias("component"))
    result = rows.join(found, F.when(usable, F.col("vector")) == F.col("of_vector"), "left")
    component = F.coalesce("component", "key")
    return result.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the group of near-duplicates of every embedding."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
