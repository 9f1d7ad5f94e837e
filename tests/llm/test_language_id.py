"""Language labels: exact probabilities on small chains, held-out accuracy, mixed and odd texts."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from claimspark.llm.language_id import languages, languages_job, marginals

SCHEMA = "doc_id long, text string, lang string, score string"


def test_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    bounds, moves = np.array([0, 4, 4, 5, 11]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(11, 3))
    expected = np.zeros_like(scores)
    for a, b in zip(bounds, bounds[1:]):
        for path in itertools.product(range(3), repeat=b - a) if b > a else ():
            weight = np.exp(sum(scores[a + i, k] for i, k in enumerate(path)) + sum(moves[j, k] for j, k in zip(path, path[1:])))
            expected[np.arange(a, b), path] += weight
    expected /= expected.sum(1, keepdims=True)
    assert np.allclose(marginals(scores, bounds, moves), expected)
    for stretch in (1, 2, 3):
        assert np.allclose(marginals(scores, bounds, moves, stretch), expected)


def test_held_out_texts_are_labelled_well(spark, sf001):
    lang = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = languages_job(spark, sf001).join(lang, "doc_id").where("held_out and lang is not null")
    right, total = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100
    assert right > 0.97


def test_mixed_and_odd_texts(spark):
    one, two = "the thing with a", "der und mit ein"
    rows = [(i, f"{one} {i}" if i % 2 else f"{two} {i}", "en" if i % 2 else "de", "x") for i in range(80)]
    rows += [(200, f"{one} {one} {two}", None, "x"), (201, None, "en", "x"), (202, "", "en", "x"), (203, "12 !?", "de", "x")]
    rows += [(204, "the " * 30000, None, "x"), (205, "und", None, "x"), (None, "und", "de", "x"), (205, "und", None, "x")]
    found = languages(spark.createDataFrame(rows, SCHEMA)).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows) - 1
    assert [by_id[i].lang_pred for i in range(200, 206)] == ["en", "und", "und", "und", "en", "de"]
    assert 0.5 < by_id[200].score < 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_rare_languages_are_learned_among_many(spark):
    rng = np.random.default_rng(4)
    words = {f"l{i:03}": ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(4)] for i in range(230)}
    rows = [(i, " ".join(words[lang] * 2), lang, "x") for i, lang in enumerate(list(words) * 6)]
    found = languages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.lang_pred for r in found} == set(words)
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in found]) > 0.97


def test_nothing_labelled_and_empty_tables(spark):
    assert languages(spark.createDataFrame([], SCHEMA)).count() == 0
    assert languages(spark.createDataFrame([(1, "the thing", None, "x")], SCHEMA).repartition(1)).first().lang_pred == "und"


def test_a_language_that_shows_late_in_long_texts_is_learned(spark):
    # Made-up texts that all begin with the same 3,000 characters of numbers.
    words = {"en": "the thing with a house", "de": "der Baum und mit ein"}
    rows = [(i, "123 " * 750 + f"{words[lang]} " * 150, lang) for i, lang in enumerate(list(words) * 60)]
    rows += [(1000 + i, words[lang], None) for i, lang in enumerate(words)]
    found = {r.doc_id: r.lang_pred for r in languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [found[1000], found[1001]] == list(words)
