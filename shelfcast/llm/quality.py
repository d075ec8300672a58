"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds one ratio of a text.  All ratios are built-in expressions, so
that the verdict is part of the scan, without a shuffle or a user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table, split_words

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with was on as be by this are from at an "
    "le la les de des et un une que dans est pour qui pas sur au par avec "
    "der die das und ist den von mit zu im ein eine für auf nicht dem "
    "el los las y en es por con para del se una como no su"
).split()


@dataclass(frozen=True)
class Rule:
    """``ratio`` names a key of :func:`ratios`; a text fails outside [low, high]."""

    name: str
    ratio: str
    low: float = 0.0
    high: float = float("inf")


RULES = (
    Rule("too short on average", "chars_per_word", low=2.0),
    Rule("words too long", "chars_per_word", high=40.0),
    Rule("too many symbols", "symbols_per_word", high=0.1),
    Rule("no function words", "stop_words", low=2.0),
    Rule("repeated lines", "dup_line_share", high=0.3),
)

def _repeated_windows() -> Column:
    """Places of 3-word windows that occur twice or more in the text, in order.

    ``keys`` holds, sorted, the hash of each window with its place in the low
    ``bits``; equal windows are neighbours there.
    """

    def place(key: Column) -> Column:
        return key.bitwiseAND(F.col("places")).cast("int")

    def pair(key: Column, i: Column) -> Column:
        other = F.get("keys", i + 1)
        a, b = place(key), place(other)
        words = [F.get("hashes", a + k) == F.get("hashes", b + k) for k in range(3)]
        same = (key.bitwiseXOR(other).bitwiseAND(F.bitwise_not("places")) == 0) & words[0] & words[1] & words[2]
        return F.when(same, F.array(a, b))

    return F.sort_array(F.array_distinct(F.flatten(F.array_compact(F.transform("keys", pair)))))


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, stop-word and line counts of ``text``; a null text counts 0."""
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: x.rlike("[^ \t-\r]"))
    df = df.withColumns({"words": split_words(value), "lines": lines})
    df = df.withColumns({"n_words": F.size("words").cast("long"), "hashes": F.transform("words", lambda w: F.xxhash64(w))})
    df = df.withColumn("places", F.expr("shiftleft(1L, length(bin(n_words))) - 1"))
    windows = F.slice("hashes", 1, F.greatest(F.size("words") - 2, F.lit(0)))
    keys = F.transform(windows, lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)).bitwiseAND(F.bitwise_not("places")) + i)
    df = df.withColumn("keys", F.sort_array(keys)).withColumn("starts", _repeated_windows())
    covered = F.transform("starts", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - p, F.lit(3))))
    return df.withColumns({
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(value, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x),
        "stop_words": F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS, *[w.title() for w in STOP_WORDS]))).cast("long"),
    }).drop("words", "lines", "hashes", "places", "keys", "starts")


def ratios() -> dict[str, Column]:
    """Ratios over the columns of :func:`text_statistics`; an empty text has 0."""

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    return {
        "chars_per_word": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_words": F.col("stop_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
    }


def apply_rules(df: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add the statistics of ``text``, ``base_failed``, ``failed_rules`` and ``kept``.

    A null or empty text has no words, fails the base rule and is not kept.
    Equal rows get equal verdicts; other columns pass through, except that
    columns named like a result are replaced.
    """
    value = ratios()
    failed = [F.when(~value[r.ratio].between(r.low, r.high), F.lit(r.name)) for r in rules]
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    df = text_statistics(df, text).withColumns({"base_failed": base, "failed_rules": F.array_compact(F.array(*failed))})
    return df.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return apply_rules(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )
