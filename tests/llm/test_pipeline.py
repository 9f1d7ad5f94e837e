"""The pipeline's stages take effect and leave clean documents alone."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_what_it_should(spark):
    def text(name: str, n: int = 80) -> str:
        return " ".join(f"{name}{i}" for i in range(n))

    passage = text("shared", 60)
    rows = [
        (1, text("alpha"), "en", "a", 9), (2, text("alpha").replace(" ", "\n"), "en", "a", 9), (3, text("alpha") + " more", "en", "a", 9),
        (4, "123 456", "en", "a", 9), (5, None, None, None, None), (6, text("beta") + " " + passage, "en", "a", 9),
        (7, passage + " " + text("gamma"), "en", None, 9), (8, passage, None, "a", 9), (None, text("delta"), "en", "a", 9),
    ]
    docs, kept = spark.createDataFrame(rows, SCHEMA), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), SCHEMA)
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [{1, 2, 3, 6, 7, 8, None}, {1, 3, 6, 7, 8, None}, {1, 6, 7, 8, None}, {1, 6, 7, None}]
    assert docs.count() == 4
    texts = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert texts[6] == (rows[5][1], 9)
    assert texts[7] == (text("gamma"), len(text("gamma")))


def test_texts_that_mix_languages_stay(spark):
    words = {"en": "the thing with a", "de": "der und mit ein", "fr": "le chose avec une"}
    rows = [(i, f"{words[lang]} {words[lang]}", lang, "a", 9) for i, lang in enumerate(list(words) * 60)]
    rows += [(900, " ".join(f"{w} {w} {w}" for w in words.values()), None, "a", 9), (901, "12 !?", None, "a", 9)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for some in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, some, "").collect()}
        assert kept == {r[0] for r in rows} - {901}


def test_pipeline_runs_over_a_folder(spark, sf0001):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    windows = corpus_pipeline.run(spark, sf0001)
    sizes = windows.groupBy("sequence_id").sum("length").collect()
    assert len(sizes) > 10
    assert max(r[1] for r in sizes) == 4096


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    def text(name: str, n: int = 80) -> str:
        return " ".join(f"{name}{i}" for i in range(n))

    rows = [
        (1, text("alpha"), "en", "a", 9), (2, text("alpha"), "en", "a", 9), (2, text("beta"), "en", "a", 9), (2, text("beta"), "en", "a", 9),
        (3, text("gamma") + " end", "en", "a", 9), (4, text("gamma"), "en", "a", 9), (4, text("delta"), "en", "a", 9),
        (5, text("own") + " " + text("delta", 60), "en", "a", 9), (5, text("lone"), "en", "a", 9), (None, text("alpha"), "en", "a", 9),
    ]
    docs, kept = spark.createDataFrame(rows, SCHEMA), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), SCHEMA)
        kept.append(sorted((r.doc_id, r.text) for r in docs.where("doc_id is not null").collect()))
        assert docs.where("doc_id is null").count() == (len(kept) == 1)
    unique = sorted((i, t) for i, t, *_ in [rows[0], rows[2], rows[4], rows[6], rows[7], rows[8]])
    assert kept[0] == sorted((i, t) for i, t, *_ in rows[:-1])
    assert kept[1] == sorted([*unique, rows[5][:2]])
    assert kept[2] == unique
    assert kept[3] == sorted([*(u for u in unique if u != rows[7][:2]), (5, text("own"))])


def test_an_empty_table_passes_through(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), SCHEMA)
    assert docs.count() == 0
