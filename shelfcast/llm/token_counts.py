"""Exact token counts at every prefix of a text.

The last token of each prefix of a piece follows from shorter prefixes: it is
the one vocabulary entry that ends there and may stand beside the last token
before it.  The counts so stored answer how many tokens any truncation has, and
where a budget of tokens ends, without encoding again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.common import read_table, worker_table
from shelfcast.llm.word_encoder import byte_letters, tokenizer_path

#: White space as the tokenizer sees it, which differs from Python's.
BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Tokens never reach from a word into the white space after it.
CHUNK = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")
BLANK_RUN = re.compile(f"[{BLANKS}]*")
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + BLANKS + r"\p{L}\p{N}]+|[" + BLANKS + "]")
#: Chunks and pairs of tokens that one worker remembers; beyond this it starts anew.
MOST_KNOWN = 1_000_000
VALUES_PER_BATCH = 4_000_000


class PrefixCounter(dict):
    """Maps a chunk (white space and the word after it) to the token counts of its prefixes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, byte_letters()
        byte = {c: b for b, c in self.letters.items()}
        self.special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.names = [w for w in vocabulary if all(c in byte for c in w)]
        self.tokens = ahocorasick.Automaton()  # finds all tokens that end at a place, longest first
        for number, name in enumerate(self.names):
            self.tokens.add_word("".join(chr(byte[c]) for c in name), (len(name), number))
        self.tokens.make_automaton()
        self.beside: dict[int, bool] = {}

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are side by side."""
        first = self.names[left]
        found = self.model.tokenize(first + self.names[right])
        return len(found) == 2 and found[0].offsets[1] == len(first.encode())

    def piece_counts(self, piece: str) -> list[int]:
        """Tokens of each prefix of a piece that the tokenizer splits no further."""
        data = piece if piece.isascii() else piece.encode("utf-8", "replace").decode("latin-1")
        if len(data) == 1:
            return [1]
        counts, last, done = [0], [0], -1  # tokens of each prefix, and the last of them
        beside, n_names = self.beside, len(self.names)
        for end, (length, token) in self.tokens.iter(data):
            if end == done:
                continue
            start = end + 1 - length
            if start:
                pair = last[start] * n_names + token
                fits = beside.get(pair)
                if fits is None:
                    fits = beside[pair] = self._may_follow(last[start], token)
                if not fits:
                    continue
            counts.append(counts[start] + 1)
            last.append(token)
            done = end
        if len(data) == len(piece):
            return counts[1:]
        ends = np.cumsum([len(c.encode("utf-8", "replace")) for c in piece]).tolist()
        return [counts[end] for end in ends]

    def __missing__(self, chunk: str) -> np.ndarray:
        if chunk[0] == " ":
            if chunk[1:].isalpha():  # a blank and letters are one piece
                self[chunk] = result = np.array(self.piece_counts(chunk), np.int32)
                return result
            if chunk[-1] in ".,!?;:" and chunk[1:-1].isalpha():  # and a mark after them is another
                word = self[chunk[:-1]]
                self[chunk] = result = np.append(word, word[-1] + np.int32(1))
                return result
        blanks = BLANK_RUN.match(chunk).end()
        counts = self.piece_counts(chunk[:blanks]) if blanks else []
        if blanks < len(chunk):  # the last blank goes with the word, those before it are a piece
            base = counts[-2] if blanks > 1 else 0
            after = []
            for piece in PIECE.findall(chunk, max(0, blanks - 1)):
                own = self.piece_counts(piece)
                if piece in ("'re", "'ve", "'ll"):  # cut short, it is a mark and a letter
                    own[1] = 2
                after += [base + n for n in own]
                base = after[-1]
            counts += after[1:] if blanks else after
        self[chunk] = result = np.array(counts, np.int32)
        return result

    def _plain(self, text: str) -> np.ndarray:
        parts = [self[c] for c in CHUNK.findall(text)]
        if not parts:
            return np.zeros(0, np.int32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        counts = np.concatenate(parts)
        totals = counts[np.cumsum(sizes) - 1]
        return counts + np.repeat(np.cumsum(totals, dtype=np.int32) - totals, sizes)

    def count(self, text: str | None) -> np.ndarray:
        """Tokens of ``text[:1]``, ``text[:2]`` and so on; the last is the text's own count."""
        text = text or ""
        for known in (self, self.beside):
            if len(known) > MOST_KNOWN:
                known.clear()
        (special,) = self.special
        if special not in text:
            return self._plain(text)
        found, before = [], 0
        *parts, tail = text.split(special)
        for part in parts:  # a special string is one token once it is complete
            found += [before + self._plain(part + special[:-1])]
            before += (int(self._plain(part)[-1]) if part else 0) + 1
            found.append(np.array([before], np.int32))
        return np.concatenate([*found, before + self._plain(tail)])


def prefix_counter(path: str) -> PrefixCounter:
    return worker_table(PrefixCounter, path)


def add_prefix_tokens(df: DataFrame, key: str, tokenizer: str, text: str = "text") -> DataFrame:
    """Rows of (key, n_bytes, prefix_tokens); ``prefix_tokens[i]`` counts the tokens of the first i + 1 characters.

    A null or empty text has no prefixes.  Repeated rows are repeated in the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)

        def packed(keys: list, sizes: list, counts: list) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, counts)]).astype(np.int32)
            values = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(counts)))
            return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(sizes, pa.int64()), values], [key, "n_bytes", "prefix_tokens"])

        for batch in batches:
            kind, keys, sizes, counts, held = batch.column(0).type, [], [], [], 0
            for name, one in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = one.as_py() or ""
                keys.append(name)
                sizes.append(len(value.encode("utf-8", "replace")))
                counts.append(counter.count(value))
                held += len(value)
                if held > VALUES_PER_BATCH:
                    yield packed(keys, sizes, counts)
                    keys, sizes, counts, held = [], [], [], 0
            if keys:
                yield packed(keys, sizes, counts)

    kind = dict(df.dtypes)[key]
    return df.select(key, text).mapInArrow(count, f"`{key}` {kind}, n_bytes long, prefix_tokens array<int>")


def longest_prefix(prefix_tokens: str, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda n: n <= budget)
    return F.when(F.array_contains(fits, True), F.size(fits) + 1 - F.array_position(F.reverse(fits), True)).otherwise(0)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``."""
    counted = add_prefix_tokens(read_table(spark, data_dir, "documents"), "doc_id", tokenizer_path("byte_bpe_50k.json"))
    total = F.coalesce(F.get("prefix_tokens", F.size("prefix_tokens") - 1), F.lit(0)).cast("long")
    return counted.select("doc_id", "n_bytes", total.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
