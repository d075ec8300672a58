"""Language identification that weighs several kinds of evidence.

The text gives a likelihood for each language.  The language that its markup
declares, and how often the texts of its host, of its address suffix and of the
whole table are in each language, give a prior.  Bayes' rule joins them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import bound_batches, read_table, release_memory, stored

#: Most labelled texts of each language from which its model is fitted.
SAMPLE = 300
CELLS = 1 << 16
UNKNOWN = "und"
#: Neighbouring trigrams overlap, so each counts for a third.
TEMPER = 1 / 3
#: Chance that declared markup names the text's language.
TRUST = 0.8
#: Texts' worth of weight that a suffix gives its hosts, and the whole table its suffixes.
SMOOTHING = 10.0


class TextModel(NamedTuple):
    """Log-probability of each hashed trigram of bytes, one row per language."""

    languages: list[str]
    table: np.ndarray


def _cells(text: str) -> np.ndarray:
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    return (data[:-2] * 40503 + data[1:-1] * 2377 + data[2:] * 67) % CELLS


def declared_language(declared: Column) -> Column:
    """The main language of a tag such as ``en-US``; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(F.coalesce(declared, F.lit("")), r"^\s*([A-Za-z]{2,3})(?:[-_].*)?\s*$", 1)), F.lit(""))


def fit_text_model(df: DataFrame, sample: int = SAMPLE) -> TextModel:
    """Fit the model on up to ``sample`` labelled texts of each language, chosen by hash."""
    order = Window.partitionBy("language").orderBy(F.xxhash64("text"))
    labelled = df.select("text", declared_language(F.col("declared")).alias("language")).where("language is not null and text is not null")
    chosen = labelled.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        release_memory()
        counts = sum(np.bincount(_cells(t), minlength=CELLS) for t in rows["text"])
        return pd.DataFrame({"language": rows["language"][:1], "counts": [counts]})

    found = sorted(chosen.groupBy("language").applyInPandas(count, "language string, counts array<long>").collect())
    counts = np.array([r["counts"] for r in found], float).reshape(-1, CELLS) + 0.05
    table = np.log(counts / counts.sum(axis=1, keepdims=True))
    #: A text in no known language fits an even spread of trigrams better than any model.
    return TextModel([*[r["language"] for r in found], UNKNOWN], np.vstack([table, np.full(CELLS, -np.log(CELLS))]).astype(np.float32))


def _posterior(logs: Column) -> Column:
    weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, x: a + x))


def identify(df: DataFrame, text: str, declared: str, host: str, trust: float = TRUST, smoothing: float = SMOOTHING) -> DataFrame:
    """Add ``language``, ``confidence`` and ``kept``.

    ``host`` may be a host name, an address or any name of a source; its suffix
    is what follows the last dot.  Null evidence has no weight.  A text without
    letters is in no language (``und``) and, like one of which no language has
    half the probability, is not kept.  Columns named like a result are replaced.
    """
    bound_batches(df.sparkSession)
    df = df.drop("language", "confidence", "kept")
    model = fit_text_model(df.select(F.col(text).alias("text"), F.col(declared).alias("declared")))
    shared = df.sparkSession.sparkContext.broadcast(model.table)
    size = len(model.languages)

    @F.pandas_udf("array<double>")
    def likelihoods(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release_memory()
        table = shared.value
        for texts in batches:
            yield texts.map(lambda t: TEMPER * table[:, _cells(t or "")].sum(axis=1, dtype=float))
        release_memory()

    name = F.regexp_extract(F.lower(F.coalesce(F.col(host), F.lit(""))), r"^(?:[a-z]+://)?([^/:?#]*)", 1)
    keys = {"_host": name, "_suffix": F.regexp_extract(name, r"\.([^.]+)$", 1)}
    share = df.select(*[c.alias(k) for k, c in keys.items()], likelihoods(F.col(text)).alias("logs")).withColumn("share", _posterior(F.col("logs")))
    sums = [F.sum(F.get("share", F.lit(i))).alias(f"n{i}") for i in range(size)]
    hosts = stored(share.groupBy("_host", "_suffix").agg(*sums), "host-languages")

    def smoothed(counts: list[Column], prior: list[Column]) -> list[Column]:
        total = sum(counts, F.lit(0.0))
        return [(n + smoothing * p) / (total + smoothing) for n, p in zip(counts, prior)]

    columns = [f"n{i}" for i in range(size)]
    suffixes = hosts.groupBy("_suffix").agg(*[F.sum(c).alias(f"s{c}") for c in columns])
    whole = hosts.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in columns]).first()
    overall = smoothed([F.lit(whole[c]) for c in columns], [F.lit(1.0 / size)] * size)
    by_suffix = smoothed([F.col(f"s{c}") for c in columns], overall)
    by_host = smoothed([F.col(c) for c in columns], by_suffix)
    priors = stored(hosts.join(suffixes, "_suffix").select(F.col("_host").alias("_name"), F.array(*by_host).alias("_prior")), "host-priors")

    df = df.withColumns({"_host": keys["_host"], "_logs": likelihoods(F.col(text)), "_said": declared_language(F.col(declared))})
    df = df.join(priors, F.col("_host") == F.col("_name"), "left")
    known = F.array(*map(F.lit, model.languages))
    said = F.when(F.array_contains(known, F.col("_said")), F.col("_said"))
    markup = F.transform(known, lambda x: F.when(said.isNull(), 0.0).when(x == said, F.log(F.lit(trust))).otherwise(F.log(F.lit((1 - trust) / max(1, size - 1)))))
    df = df.withColumn("_logs", F.zip_with(F.zip_with("_logs", F.transform("_prior", lambda p: F.log(p)), lambda a, b: a + b), markup, lambda a, b: a + b))
    df = df.withColumn("_share", _posterior(F.col("_logs"))).withColumn("confidence", F.array_max("_share"))
    blank = ~F.coalesce(F.col(text), F.lit("")).rlike(r"\p{L}")
    df = df.withColumn("language", F.when(blank, UNKNOWN).otherwise(F.get(known, F.array_position("_share", F.col("confidence")).cast("int") - 1)))
    df = df.withColumn("kept", (F.col("language") != UNKNOWN) & (F.col("confidence") >= 0.5))
    return df.drop("_host", "_name", "_logs", "_said", "_prior", "_share")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, whose source stands for its host."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return identify(docs, "text", "lang", "source").select("doc_id", "language", "confidence", "kept")
