"""A prefix trie of conversations, to see how much of their text is shared.

Every task inserts its conversations into a z-fast trie of its own: a compacted
trie whose nodes are found by hashing.  A node's edge covers a range of depths,
and the node is stored under its prefix at the range's two-fattest depth, the one
divisible by the highest power of two.  A binary search over such depths finds
where a conversation leaves the trie in about log(turns) steps.  Full tries are
expanded to one row for each prefix, and the rows of all tasks are added up, so
that a prefix shared by many conversations reaches the shuffle once for each trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table, stored

#: The textless node that all conversations start from.
ROOT = bytes(16)
#: Turns that a trie may hold before it is expanded and a new one begun.
TURNS_PER_TRIE = 500_000
#: Conversation ids that are joined before they are hashed in turn.
IDS_PER_PART = 10_000
NODE = "node binary, parent binary, depth long, conv_id long, n_convs long, n_ends long, n_bytes long"


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & -1 << (low ^ high).bit_length() - 1


class Edge:
    """A node of the compacted trie with the edge that leads to it, from depth ``start`` to ``end``.

    ``path`` holds the node ids of a conversation through it, by depth.
    ``ends`` and ``least`` describe the conversations that end here.
    """

    __slots__ = ("path", "sizes", "start", "end", "parent", "ends", "least")

    def __init__(self, path: list[bytes], sizes: list[int], start: int, end: int, parent: Edge | None):
        self.path, self.sizes, self.start, self.end, self.parent = path, sizes, start, end, parent
        self.ends, self.least = 0, None


class ZFastTrie:
    def __init__(self):
        self.root = Edge([ROOT], [0], -1, 0, None)
        self.handles: dict[bytes, Edge] = {}
        self.first: dict[bytes, Edge] = {}  # edges by the first node on them
        self.turns = 0

    def _register(self, edge: Edge) -> None:
        self.handles[edge.path[two_fattest(edge.start, edge.end)]] = edge
        self.first[edge.path[edge.start + 1]] = edge

    def locate(self, path: list[bytes]) -> Edge:
        """The deepest node that lies on ``path``, by fat binary search."""
        found, low, high = self.root, 0, len(path) - 1
        while low < high:
            depth = two_fattest(low, high)
            edge = self.handles.get(path[depth])
            if edge is None:
                high = depth - 1
            elif edge.end < len(path) and edge.path[edge.end] == path[edge.end]:
                found, low = edge, edge.end
            else:  # the path leaves the trie on this edge
                return edge.parent
        return found

    def insert(self, path: list[bytes], sizes: list[int], count: int, least: int) -> None:
        """Add ``count`` equal conversations, of which ``least`` is the least id."""
        at, last = self.locate(path), len(path) - 1
        if at.end < last:
            edge = self.first.get(path[at.end + 1])
            if edge is not None:  # split the edge where the path leaves it
                low, high = at.end + 1, min(edge.end, last)
                while low < high:
                    middle = (low + high + 1) // 2
                    low, high = (middle, high) if edge.path[middle] == path[middle] else (low, middle - 1)
                fork = Edge(edge.path, edge.sizes, at.end, low, at)
                edge.start, edge.parent = low, fork
                self._register(fork)
                self._register(edge)
                at = fork
        if at.end < last:
            at = Edge(path, sizes, at.end, last, at)
            self._register(at)
            self.turns += last - at.start
        at.ends += count
        at.least = least if at.least is None else min(at.least, least)

    def expand(self) -> Iterator[tuple]:
        """One row for each prefix: see NODE."""
        edges = sorted({id(e): e for e in self.first.values()}.values(), key=lambda e: -e.start)
        totals = {id(e): [e.ends, e.least] for e in (self.root, *edges)}
        for edge in edges:  # children come before their parents
            count, least = totals[id(edge)]
            above = totals[id(edge.parent)]
            above[0] += count
            above[1] = least if above[1] is None else min(above[1], least)
        for edge in (self.root, *edges):
            count, least = totals[id(edge)]
            for depth in range(edge.start + 1, edge.end + 1):
                parent = edge.path[depth - 1] if depth else None
                yield edge.path[depth], parent, depth, least, count, edge.ends if depth == edge.end else 0, edge.sizes[depth]


def as_batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Rows (conv_id, path, sizes): the ids of the nodes that each conversation passes, and the bytes of their last texts.

    Only a digest and the size of each turn are gathered.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    marked = turns.where("conv_id is not null").select("conv_id", F.struct("turn", role.alias("role"), mark.alias("mark"), F.octet_length(text).cast("long").alias("size")).alias("one"))
    if conversations is not None:
        marked = marked.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(marked.schema["one"].dataType).alias("one")))
    ordered = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    ordered = ordered.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turns.mark").alias("marks"), F.col("turns.size").alias("sizes"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for marks in batch.column("marks").to_pylist():
                path = [ROOT]
                for one in marks:
                    path.append(blake2b(path[-1] + one.encode(), digest_size=16).digest())
                paths.append(path)
            sizes = [[0, *s] for s in batch.column("sizes").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))], ["conv_id", "path", "sizes"])

    return ordered.mapInArrow(chain, "conv_id long, path array<binary>, sizes array<long>")


def trie_nodes(paths: DataFrame, most_turns: int = TURNS_PER_TRIE) -> DataFrame:
    """One row for each prefix that occurs: see NODE."""
    names, types = [c.split()[0] for c in NODE.split(", ")], [pa.binary(), pa.binary(), *[pa.int64()] * 5]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie()
        for batch in batches:
            equal: dict[bytes, list] = {}  # a batch's equal conversations are inserted together
            for conv_id, path, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))):
                one = equal.setdefault(path[-1], [path, sizes, 0, conv_id])
                one[2], one[3] = one[2] + 1, min(one[3], conv_id)
            for one in equal.values():
                trie.insert(*one)
            if trie.turns > most_turns:
                yield as_batch(list(trie.expand()), names, types)
                trie = ZFastTrie()
        if trie.turns or trie.root.ends:
            yield as_batch(list(trie.expand()), names, types)

    merged = [F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"), F.max("n_bytes").alias("n_bytes")]
    return paths.mapInArrow(build, NODE).groupBy("node").agg(*merged)


def subtree_totals(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Per node: ``saved_tokens`` and ``n_leaves`` summed over its subtree, and ``n_children``.

    A node belongs to its least conversation.  On a conversation's path these
    nodes come last, so its totals at every depth are sums from the end, and
    each node adds up those of the conversations that pass it.
    """
    own = F.struct("depth", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"), (F.col("n_ends") == F.col("n_convs")).alias("leaf"))
    owned = nodes.groupBy(F.col("conv_id").alias("owner")).agg(F.collect_list(own).alias("own"))
    joined = paths.join(owned, F.col("conv_id") == F.col("owner")).select("path", "own")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, own in zip(batch.column("path").to_pylist(), batch.column("own").to_pylist()):
                by_depth, saved, leaves, child = {x["depth"]: x for x in own}, 0, 0, 0
                for depth in range(len(path) - 1, -1, -1):
                    mine = by_depth.get(depth)
                    if mine:
                        saved, leaves = saved + mine["saved"], leaves + mine["leaf"]
                    rows.append((path[depth], saved, leaves, child))
                    child = int(mine is not None)
            yield as_batch(rows, ["of_node", "saved", "leaves", "children"], [pa.binary(), *[pa.int64()] * 3])

    parts = joined.mapInArrow(spread, "of_node binary, saved long, leaves long, children long")
    return parts.groupBy("of_node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"), F.sum("children").alias("n_children"))


def ending_digests(paths: DataFrame, part_size: int = IDS_PER_PART) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids in ascending order, joined by commas.

    Ids are joined in parts, which one task then hashes in turn, holding one part at a time.
    """
    ends = paths.select(F.element_at("path", -1).alias("end"), "conv_id")
    parts = ends.groupBy("end", F.floor(F.col("conv_id") / part_size).alias("part"))
    parts = parts.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            rows = []
            for end, ids in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist()):
                if end == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    rows.append((node, state.hexdigest()))
                node, state = end, sha256(ids.encode())
            yield as_batch(rows, ["end", "ends_sha256"], [pa.binary(), pa.string()])
        if node is not None:
            yield as_batch([(node, state.hexdigest())], ["end", "ends_sha256"], [pa.binary(), pa.string()])

    return parts.repartition("end").sortWithinPartitions("end", "part").select("end", "ids").mapInArrow(digest, "end binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct start of a conversation, the textless root included.

    ``turns`` has the columns conv_id, turn, role and text; others are not read.
    ``conversations`` may list all values of conv_id, for those without a turn.
    Each row has its least conversation and depth, its parent's least
    conversation, the conversations, children and leaves at or below it, the
    bytes saved when shared texts are kept once, and a digest of the
    conversations that end there.

    Turns are ordered by number, null first, then by role and content; a null
    role or text counts as empty.  Repeated rows are turns of their own.  Rows
    without a conv_id belong to no conversation.  Texts of any length count as a
    whole.  Without conversations there is no node.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    nodes = stored(trie_nodes(paths), "trie-nodes")
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(subtree_totals(nodes, paths), F.col("node") == F.col("of_node"))
    found = found.join(ending_digests(paths), F.col("node") == F.col("end"), "left").join(parents, F.col("parent") == F.col("above"), "left")
    digest = F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest()))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", digest.alias("ends_sha256"))


def shared_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations of a folder."""
    return conversation_trie(read_table(spark, data_dir, "conversations"))
