"""Prepare a training corpus from the documents table.

The stages drop texts in no known language, keep one text of each group of near
duplicates, mask secrets, mix the sources to their target weights, and pack the
result into sequences.  Each stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table, stored
from shelfcast.llm.languages import identify
from shelfcast.llm.mixing import mix, word_count
from shelfcast.llm.packing import pack
from shelfcast.llm.secrets import redact
from shelfcast.llm.shingle_join import near_duplicates
from shelfcast.llm.word_encoder import tokenizer_path
from shelfcast.operators.broadcast import sized_broadcast


def whole_row(docs: DataFrame) -> Column:
    """All columns of a document as one, so that they clash with none that a stage adds."""
    return F.struct(*docs.columns).alias("row")


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep texts in a known language."""
    return identify(docs.select(whole_row(docs), "text", "lang", "source"), "text", "lang", "source").where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the text with the least id of each group of near duplicates, once.

    Repeated rows are kept once, and texts under a repeated id count one by one.
    Rows without an id are in no group and stay.  Only repeated rows are moved
    between machines, the others are decided by their keys.
    """
    rows = docs.select(whole_row(docs), F.struct("doc_id", F.xxhash64("text").alias("content")).alias("key"), "text")
    groups = near_duplicates(rows.where("key.doc_id is not null"), "key").groupBy("key")
    groups = groups.agg(F.bool_or(F.col("component_id") < F.col("key")).alias("near"), (F.count("key") > 1).alias("repeated"))
    marks = stored(groups.where("near or repeated").withColumnRenamed("key", "marked"), "near-duplicates")
    found = rows.drop("text").join(sized_broadcast(marks), F.col("key") == F.col("marked"), "left")
    single = found.where("marked is null").select("row.*")
    return single.union(found.where("repeated and not near").dropDuplicates(["key"]).select("row.*"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mask, and count the characters again."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out texts, so that each source has its share of words."""
    mixed = mix(docs.select(whole_row(docs), "doc_id", "source", word_count().alias("size")))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every text in a sequence of at most 4096 ids."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
