"""Token ids in seekable zstandard files.

A file holds one frame for each document, in order of document id, then a frame
with the document ids, then a seek table: a skippable frame that lists the
compressed size, plain size and checksum of every frame.  A reader loads the
table from the end of the file and decompresses only the frames it needs.
Ordinary zstandard tools read the files too.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import new_folder, read_table, stored
from shelfcast.llm.word_encoder import tokenizer_path, word_encoder

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")
HAS_CHECKSUMS = 0x80
ROWS_PER_BATCH = 2000


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``folder`` (a path or an address), and its path there."""
    return fs.FileSystem.from_uri(folder if "://" in folder else folder.removeprefix("file:"))


class FrameWriter:
    """Appends independent frames to a binary stream and ends it with a seek table."""

    def __init__(self, stream, level: int = 3):
        self.stream, self.entries = stream, []
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)

    def add(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.stream.write(frame)
        self.entries.append(ENTRY.pack(len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def finish(self) -> None:
        table = b"".join(self.entries) + FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class FrameReader:
    """Reads single frames of a file by number, checking each against the seek table."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        file.seek(size - FOOTER.size)
        n, _, magic = FOOTER.unpack(file.read(FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError("not a seekable zstandard file")
        file.seek(size - FOOTER.size - n * ENTRY.size)
        self.entries = list(ENTRY.iter_unpack(file.read(n * ENTRY.size)))
        self.starts = [0]
        for packed, _, _ in self.entries:
            self.starts.append(self.starts[-1] + packed)
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.entries)

    def read(self, number: int) -> bytes:
        packed, plain, checksum = self.entries[number]
        self.file.seek(self.starts[number])
        data = self.decompressor.decompress(self.file.read(packed), max_output_size=plain) if plain else b""
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} does not match its checksum")
        return data


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and write the ids under ``folder``, in ascending id order.

    Returns one row per file: ``part`` (its place in the order), ``file``,
    ``n_docs`` and ``n_tokens``.  A task that runs again writes a new file, and
    only files listed in the result count.  A null text is an empty document;
    null ids come first; rows with equal ids follow each other by text.  Other
    columns are not read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        store, root = file_system(folder)
        name, ids, n_tokens = f"{uuid.uuid4().hex}.ids.zst", [], 0
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}", compression=None) as stream:
            frames = FrameWriter(stream)
            for batch in batches:
                for one in batch.column(1):
                    data = encoder.encode(one.as_py())
                    n_tokens += len(data) // 4
                    frames.add(data)
                ids += batch.column(0).to_pylist()
            frames.add(struct.pack(f"<{len(ids)}?{len(ids)}q", *[i is not None for i in ids], *[i or 0 for i in ids]))
            frames.finish()
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "file": name, "n_docs": len(ids), "n_tokens": n_tokens}])

    ordered = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    return stored(ordered.mapInArrow(write, "part long, file string, n_docs long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of ``files``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['file']}") as file:
                    frames, start = FrameReader(file), row["start"]
                    n = len(frames) - 1
                    known = struct.unpack(f"<{n}?{n}q", frames.read(n))
                    for first in range(0, n, ROWS_PER_BATCH):
                        rows = []
                        for i in range(first, min(n, first + ROWS_PER_BATCH)):
                            data = frames.read(i)
                            rows.append((known[n + i] if known[i] else None, start, len(data) // 4, zlib.crc32(data)))
                            start += len(data) // 4
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(max(1, files.count()), "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to files, and describe each document as read back from them."""
    folder = new_folder(spark, "token-archive")
    files = write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(files, folder)
