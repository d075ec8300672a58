"""A Merkle manifest of a dataset, which proves each record against one digest.

Every record's digest is a leaf.  Runs of neighbouring nodes are hashed together
until one root for each source is left, and these make a tree in turn.  The trees
are built in aligned blocks of leaves, one task for each, then in blocks of the
blocks' tops, and so on.

A leaf that arrives changed makes a new version of the tree.  The version copies
only the leaf's ancestors and shares all other nodes with the original; above its
block it goes on through the siblings that the upper blocks hand down.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import stored
from shelfcast.operators.series import ordered_positions

#: Neighbouring nodes that are hashed together.
RUN = 3
#: Levels of a tree that one task builds.
LEVELS = 7
PROOF = "array<struct<before:string,after:string>>"


def joined_digest(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def record_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a record: for each value its bytes, a colon and the value itself, or ``-`` for null."""

    def framed(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def height(size: int, most: int) -> int:
    """Levels that a block adds to a tree of ``size`` nodes, ``most`` if the tree has that many."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // RUN), levels + 1
    return levels


def block_levels(digests: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block level by level; the last level is its top."""
    built = [digests]
    for _ in range(levels):
        below = built[-1]
        built.append([joined_digest(*below[i : i + RUN]) for i in range(0, len(below), RUN)])
    return built


def copied_path(levels: list[list[str]], place: int, digest: str) -> list[str]:
    """A new version of a block in which the leaf at ``place`` is ``digest``: the copied ancestors, upwards."""
    copies = []
    for level in levels[:-1]:
        first = place - place % RUN
        run = level[first : first + RUN]
        run[place - first] = digest
        digest, place = joined_digest(*run), place // RUN
        copies.append(digest)
    return copies


def block_tops(nodes: DataFrame, most: int = LEVELS) -> DataFrame:
    """The top of every block of rows (tree, place, size, digest), as rows of the same kind."""
    span = RUN**most

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, place, size = (table.column(c)[0].as_py() for c in ("tree", "place", "size"))
        levels = height(size, most)
        top = block_levels(table.column("digest").to_pylist(), levels)[-1][0]
        return pa.table({"tree": [tree], "place": [place // span], "size": [-(-size // RUN**levels)], "digest": [top]})

    grouped = nodes.select("tree", "place", "size", "digest").groupBy("tree", F.floor(F.col("place") / span))
    return grouped.applyInArrow(build, "tree long, place long, size long, digest string")


def climb(nodes: DataFrame, largest: int, most: int = LEVELS) -> list[DataFrame]:
    """The nodes, the tops of their blocks, and so on up to one node for each tree; ``largest`` is the size of the largest."""
    stages = [nodes]
    while largest > 1:
        stages.append(stored(block_tops(stages[-1], most), "manifest-tops"))
        largest = -(-largest // RUN**most)
    return stages


def descend(nodes: DataFrame, above: DataFrame, kept: Sequence[str] = (), most: int = LEVELS) -> DataFrame:
    """Add to each node its way to the root, given that of the blocks' tops.

    ``above`` holds tree, place, subroot, root and proof of each top.  With
    ``kept``, the nodes are records, and their versions are added as well.
    """
    types, span = dict(nodes.dtypes), RUN**most
    schema = ["tree long", "place long", "digest string", "subroot string", "root string", f"proof {PROOF}"]
    if kept:
        schema += [f"`{c}` {types[c]}" for c in kept] + ["received_root string", "copied array<string>"]

    def walk(mine: pa.Table, top: pa.Table) -> pa.Table:
        mine = mine.sort_by("place")
        digests, places = mine.column("digest").to_pylist(), mine.column("place").to_pylist()
        levels = block_levels(digests, height(mine.column("size")[0].as_py(), most))
        over = [(x["before"], x["after"]) for x in top.column("proof")[0].as_py()]
        before, after, ends = [], [], [0]
        for place in places:
            at = place % span
            for level in levels[:-1]:
                first = at - at % RUN
                before.append("".join(level[first:at]))
                after.append("".join(level[at + 1 : first + RUN]))
                at //= RUN
            before += [x for x, _ in over]
            after += [x for _, x in over]
            ends.append(len(before))
        proof = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"]))
        columns = {c: mine.column(c) for c in ("tree", "place", "digest")}
        columns |= {c: pa.array(top.column(c).to_pylist() * len(mine), pa.string()) for c in ("subroot", "root")} | {"proof": proof}
        if kept:
            roots, versions = [], []
            for place, digest, received in zip(places, digests, mine.column("received").to_pylist()):
                copies = copied_path(levels, place % span, received)
                for left, right in over:
                    copies.append(joined_digest(left, copies[-1] if copies else received, right))
                roots.append(copies[-1] if copies else received)
                versions.append(copies if received != digest else None)
            columns |= {c: mine.column(c) for c in kept}
            columns |= {"received_root": pa.array(roots, pa.string()), "copied": pa.array(versions, pa.list_(pa.string()))}
        return pa.table(columns)

    blocks = nodes.withColumn("block", F.floor(F.col("place") / span)).groupBy("tree", "block")
    return blocks.cogroup(above.groupBy("tree", "place")).applyInArrow(walk, ", ".join(schema))


def build_manifest(df: DataFrame, key: str, source: str, columns: Sequence[str], received: Mapping[str, str] | None = None, levels: int = LEVELS) -> DataFrame:
    """One row for each row of ``df``: its place in the manifest, and whether what was received is proven by it.

    ``columns`` make up a record.  ``received`` names, for some of them, the
    columns that hold the values as they arrived.  The result has

    * ``key`` under its own name, and ``leaf``, the record's digest;
    * ``subroot`` and ``root``, the digests of the source and of all data;
    * ``proof``: for every level up to the root, the digests ``before`` and
      ``after`` the node in its run;
    * ``received_root``: the root that follows from the received record and the proof;
    * ``copied``: the ancestors of the version that a changed record makes; null if nothing changed.

    Leaves ascend by key, null first; equal keys by digest.  Sources ascend by
    name, null first.  An empty table has no root and gives no rows.  Texts of any
    length are hashed where they lie, and only digests are moved.  One task builds
    ``levels`` levels of a tree.
    """
    arrived = [(received or {}).get(c, c) for c in columns]
    leaves = df.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), record_digest(columns).alias("digest"), record_digest(arrived).alias("received"))
    leaves = stored(leaves, "manifest-leaves")
    sources = ordered_positions(leaves.groupBy("source").agg(F.count("digest").alias("size")), ["source"], "tree")
    sources = stored(sources.select(F.col("source").alias("of_source"), "tree", "size"), "manifest-sources")
    n_sources, most = sources.agg(F.count("size"), F.coalesce(F.max("size"), F.lit(0))).first()

    placed = leaves.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).select("tree", "size", "key", "digest", "received")
    placed = ordered_positions(placed, ["key", "digest", "received"], "place", ["tree"])
    stages = climb(placed, most, levels)
    heads = stages[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_sources).cast("long").alias("size"), "digest")
    upper = climb(heads, n_sources, levels)

    none = F.lit(None).cast("string")
    above = upper[-1].select("tree", "place", "digest", none.alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    for nodes in reversed(upper[:-1]):
        above = descend(nodes, above, most=levels)
    above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "proof")
    for nodes in reversed(stages[1:-1]):
        above = descend(nodes, above, most=levels).drop("digest")
    found = descend(placed, above, ["key"], levels)
    return found.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof", "received_root", "copied")


def proof_digest(proof: str = "proof") -> Column:
    """One digest for all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda p: F.concat(p["before"], p["after"])), ""), 256)
