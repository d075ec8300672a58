"""Secret scans: known credential patterns, and formats learned from them.

The patterns find assignments of passwords and tokens, access keys and long hex
strings.  From labelled credentials a probabilistic automaton is inferred: their
character classes form a prefix tree, whose states are merged where their
outgoing frequencies are compatible.  Long strings that the patterns miss count
as secrets if the automaton finds their format as likely as that of labelled
credentials it has not seen, unless they are written like words.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import bound_batches, read_table, stored

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
NAMES = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings whose format is scored.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "format")
SPAN = "array<struct<start:int,end:int,kind:int,value:string>>"
#: Most labelled credentials from which the automaton is inferred.
SAMPLE = 400
#: By character classes alone, a key of this format is the same as a word.
WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def find_spans(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, end, kind, value) of pattern matches and of candidates (kind 3) that touch none of them."""
    if not text:
        return []
    lowered, spans = text.lower(), []
    if any(n in lowered for n in NAMES):
        spans += [(m.start(), m.end(), 0, m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), m.end(), 1, m[0]) for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), 2, m[0]) for m in HEX.finditer(text)]
    known = sorted(spans)
    for m in CANDIDATE.finditer(text):
        if not any(a < m.end() and m.start() < b for a, b, _, _ in known):
            spans.append((m.start(), m.end(), 3, m[0]))
    return sorted(spans)


def symbols(value: str) -> str:
    """Character classes: digit, lower case, upper case; other characters stand for themselves."""
    return "".join("d" if c.isdigit() else "l" if c.islower() else "u" if c.isupper() else c for c in value)


class FormatAutomaton:
    """A probabilistic automaton inferred by merging compatible prefix-tree states."""

    def __init__(self, values: Iterable[str], confidence: float = 0.05):
        self.next: dict[int, dict[str, int]] = defaultdict(dict)
        self.count: dict[int, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        values, size = sorted(values), 1
        held = values[::5] if len(values) >= 20 else []
        for value in [v for k, v in enumerate(values) if k % 5] if held else values:
            state = 0
            for c in [*symbols(value), ""]:  # the empty symbol ends a string
                self.count[state][c] += 1
                if c:
                    if c not in self.next[state]:
                        self.next[state][c], size = size, size + 1
                    state = self.next[state][c]
        self._merge_states()
        scores = sorted(map(self.likelihood, held or values))
        #: Format likelihood that all but one in twenty of the credentials held out reach.
        self.threshold = scores[len(scores) // 20] if scores else math.inf

    def _compatible(self, a: int, b: int) -> bool:
        """Whether no outgoing frequency of two states, or of those below them, differs beyond chance."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            limit = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for c in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a].get(c, 0) / n - self.count[b].get(c, 0) / m) > limit:
                    return False
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys() if self.next[a][c] != self.next[b][c]]
            if len(pairs) > 10_000:
                return False
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to the states from ``a`` on."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            for c, n in self.count[b].items():
                self.count[a][c] += n
            for c, child in self.next[b].items():
                if c in self.next[a]:
                    pairs.append((self.next[a][c], child))
                else:
                    self.next[a][c] = child

    def _merge_states(self) -> None:
        kept, seen = [0], {0}
        while True:
            edge = next(((s, c, t) for s in kept for c, t in sorted(self.next[s].items()) if t not in seen), None)
            if edge is None:
                return
            state, symbol, child = edge
            match = next((k for k in kept if self._compatible(k, child)), None)
            if match is None:
                kept.append(child)
                seen.add(child)
            else:
                self.next[state][symbol] = match
                self._fold(match, child)

    def likelihood(self, value: str) -> float:
        """Mean log-likelihood of the value's symbols; unseen ones count as one in a thousand."""
        state, total, word = 0, 0.0, [*symbols(value), ""]
        for c in word:
            counts = self.count[state] if state is not None else {}
            total += math.log(counts[c] / sum(counts.values())) if counts.get(c) else math.log(0.001)
            state = self.next[state].get(c) if state is not None else None
        return total / len(word)

    def accepts(self, value: str) -> bool:
        return self.likelihood(value) >= self.threshold and not WORD.fullmatch(value)


def with_spans(df: DataFrame, text: str = "text", out: str = "found") -> DataFrame:
    """Add pattern matches and candidates of each whole text; a null text has none."""

    @F.pandas_udf(SPAN)
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("start", "end", "kind", "value"), s)) for s in find_spans(t)])

    return df.withColumn(out, found(F.col(text)))


def learn_formats(found: DataFrame, sample: int = SAMPLE) -> FormatAutomaton:
    """Infer the automaton from at most ``sample`` values that patterns have labelled, chosen by hash."""
    values = found.select(F.explode("found").alias("s")).where("s.kind < 3").select("s.value").distinct()
    return FormatAutomaton(r["value"] for r in values.orderBy(F.xxhash64("value"), "value").limit(sample).collect())


def keep_secrets(found: DataFrame, formats: FormatAutomaton) -> DataFrame:
    """Drop candidates whose format is less likely than that of labelled credentials."""

    @F.pandas_udf("array<boolean>")
    def likely(values: pd.Series) -> pd.Series:
        return values.map(lambda row: [formats.accepts(v) for v in row])

    flags = likely(F.transform("found", lambda s: F.when(s["kind"] == 3, s["value"]).otherwise("")))
    return found.withColumn("flags", flags).withColumn("found", F.filter("found", lambda s, i: (s["kind"] < 3) | F.get("flags", i))).drop("flags")


def mask_text(text: str | None, formats: FormatAutomaton, mask: str) -> str | None:
    parts, end = [], 0
    for start, stop, kind, value in find_spans(text):
        if stop > end and (kind < 3 or formats.accepts(value)):
            parts += [text[end:start], mask] if start >= end else []  # a span that overlaps the last one extends it
            end = stop
    return "".join([*parts, text[end:]]) if parts else text


def redact(df: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``.  Null and clean texts stay as they are."""
    bound_batches(df.sparkSession)
    formats = learn_formats(with_spans(df.select(text), text))

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: mask_text(t, formats, mask))

    return df.withColumn(text, masked(F.col(text)))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def _count(kind: int) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of secrets in every document."""
    found = stored(with_spans(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text"), "secret-spans")
    kept = keep_secrets(found, learn_formats(found))
    # ordered by start, then kind
    ordered = kept.withColumn("found", F.sort_array(F.transform("found", lambda s: F.struct(s["start"], s["kind"], s["end"]))))
    counts = [_count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    digest = F.sha2(_listed(F.filter("found", lambda s: s["kind"] < 3)), 256)
    return ordered.select("doc_id", *counts, digest.alias("base_sha256"), _listed(F.col("found")).alias("spans"))
