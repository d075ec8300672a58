"""Best-fit packing of documents into sequences of a fixed capacity.

The plan depends only on how many pieces have each length, at most one count
per unit of capacity, whatever the size of the corpus.  Pieces above a third of
the capacity are matched first, at most two to a sequence, each with the
largest that fits beside it.  Smaller ones then go, longest first, to the
sequences with the least room that still holds them.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table, release_memory, running_total, stored, unit_hash
from shelfcast.llm.word_encoder import tokenizer_path, word_encoder

CAPACITY = 4096


class Run(NamedTuple):
    """Pieces ``first_rank`` onwards of one length, dealt to ``bins`` sequences in turn from ``sequence`` on, at ``offset``."""

    length: int
    first_rank: int
    pieces: int
    sequence: int
    bins: int
    offset: int


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Place ``counts[length]`` pieces of each length into as few sequences as best fit finds."""
    left = {n: c for n, c in counts.items() if c > 0}
    placed = dict.fromkeys(left, 0)
    runs: list[Run] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free room -> (first sequence, sequences)
    rooms: list[int] = []
    opened = 0

    def put(length: int, pieces: int, sequence: int, bins: int, offset: int) -> None:
        runs.append(Run(length, placed[length], pieces, sequence, bins, offset))
        placed[length] += pieces
        left[length] -= pieces

    def free(amount: int, sequence: int, bins: int) -> None:
        if amount and bins:
            if amount not in room:
                room[amount] = []
                insort(rooms, amount)
            room[amount].append((sequence, bins))

    large = sorted(n for n in left if 3 * n > capacity)
    for n in reversed(large):
        while left[n]:
            fitting = [m for m in large[: bisect_left(large, capacity - n + 1)] if left[m] > (m == n)]
            m = fitting[-1] if fitting else 0
            bins = left[n] if not m else left[n] // 2 if m == n else min(left[n], left[m])
            put(n, bins, opened, bins, 0)
            if m:
                put(m, bins, opened, bins, n)
            free(capacity - n - m, opened, bins)
            opened += bins
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect_left(rooms, n)
            if at == len(rooms):  # no sequence has room: open new ones, each filled with this length
                each = min(capacity // n, left[n])
                free(capacity, opened, left[n] // each)
                opened += left[n] // each
                continue
            space = rooms[at]
            sequence, bins = room[space].pop()
            if not room[space]:
                del room[space], rooms[at]
            used = min(bins, left[n])
            each = min(space // n, left[n] // used)
            put(n, used * each, sequence, used, capacity - space)
            free(space - n * each, sequence, used)
            free(space, sequence + used, bins - used)
    return runs


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of at most ``capacity`` ids: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for key, one in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = encoder.encode(one.as_py())
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at : at + 4 * capacity]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    pairs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return pairs.mapInArrow(cut, "doc_id long, piece long, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all texts: the columns of :func:`cut_pieces` with ``sequence_id`` and ``offset``.

    A null text is an empty document, which still has its end id.  Repeated
    rows are packed as often as they occur.  An empty table gives no rows;
    other columns are not read.
    """
    pieces = stored(cut_pieces(docs, tokenizer, capacity, doc_id, text), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most one row per unit of capacity
    runs = sorted(plan_bins(counts, capacity))
    first = dict(zip(sorted(counts), np.cumsum([0, *[counts[n] for n in sorted(counts)]]).tolist()))
    table = np.array([(first[r.length] + r.first_rank, *r) for r in runs], dtype=np.int64).reshape(-1, 7)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        starts = np.array(sorted(first.items()), dtype=np.int64)
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)) for c in ("length", "before"))
            rank = starts[np.searchsorted(starts[:, 0], length), 1] + rank
            run = table[np.searchsorted(table[:, 0], rank, side="right") - 1]
            turn, bins = rank - run[:, 0], run[:, 5]
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            places = [pa.array(run[:, 4] + turn % bins), pa.array(run[:, 6] + turn // bins * length)]
            yield pa.RecordBatch.from_arrays([*kept, *places], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    pieces = pieces.withColumns({"one": F.lit(1).cast("long"), "u": unit_hash("doc_id", "piece", "ids_crc32")})
    ranked = running_total(pieces, ["length"], "u", ["u", "doc_id", "piece"], "one")
    placed = ranked.mapInArrow(place, "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long")
    return placed.withColumn("piece", F.col("piece").cast("int"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every piece of every document in a sequence of at most 4096 ids."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
