"""Each stage of the corpus pipeline takes effect and passes other columns on."""

from __future__ import annotations

import pytest

corpus = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, size string, kept int, same string, copy int"


def docs(spark, rows):
    """Documents with columns named like those that the stages use."""
    return spark.createDataFrame([(*r, len(r[1] or ""), "r", "s", 5, "t", 9) for r in rows], SCHEMA)


def check_columns(found):
    assert found.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert {tuple(r)[5:] for r in found.collect()} <= {("r", "s", 5, "t", 9)}


def test_texts_in_no_language_go(spark):
    rows = [(i, "the cat and the dog are in the house with " * 5, "en", "a") for i in range(20)]
    found = corpus.keep_languages(spark, docs(spark, [*rows, (50, None, None, None), (51, "12 345 # 99", "en", "a")]), "")
    check_columns(found)
    assert {r["doc_id"] for r in found.collect()} == set(range(20))


def test_one_text_of_each_group_stays(spark):
    """Made-up texts: id 7 stands for a near copy of 5 and for a text of its own; one row has no id."""
    words = [f"w{i}" for i in range(90)]
    text = " ".join(words)
    rows = [(5, text), (7, text + " end"), (7, "a text of its own with words enough"), (8, text), (8, text), (9, "other"), (None, text), (10, None)]
    found = corpus.drop_near_duplicates(spark, docs(spark, [(*r, "en", "a") for r in rows]), "")
    check_columns(found)
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in found.collect()) == sorted([(0, text), (5, text), (7, rows[2][1]), (9, "other"), (10, "")])


def test_secrets_are_masked_and_characters_counted(spark):
    """The credential is made up for the test."""
    found = corpus.mask_secrets(spark, docs(spark, [(1, "password = hunter2hunter2 ok", "en", "a"), (2, "clean", "en", "a")]), "")
    check_columns(found)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert "hunter2" not in rows[1]["text"] and rows[1]["n_chars"] == len(rows[1]["text"]) and rows[2]["text"] == "clean"


def test_sources_near_their_targets(spark):
    rows = [(i, "one two three four", "en", "ab"[i >= 300]) for i in range(600)]
    found = corpus.mix_sources(spark, docs(spark, rows), "")
    check_columns(found)
    counts = {r["source"]: r["count"] for r in found.groupBy("source").count().collect()}
    assert abs(counts["a"] - 600 * 5 / 7) <= 2 and abs(counts["b"] - 600 * 2 / 7) <= 2


def test_texts_are_packed(spark):
    found = corpus.pack_sequences(spark, docs(spark, [(i, "some words here " * 600, "en", "a") for i in range(6)]), "").collect()
    assert {r["doc_id"] for r in found} == set(range(6)) and len({r["sequence_id"] for r in found}) < 6
