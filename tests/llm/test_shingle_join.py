"""Near copies against a comparison of all pairs of small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from claimspark.llm import shingle_join, word_repeats

SCHEMA = "doc_id long, text string, size int, component string"


def made_up_texts(seed: int) -> list[tuple]:
    """Chains of edits around the threshold, copies that differ in case and white space, a shared passage, odd rows."""
    rng = random.Random(seed)
    shared = [f"s{i}" for i in range(60)]
    texts = []
    for base in range(8):
        words = [f"b{base}w{rng.randrange(300)}" for _ in range(rng.choice([4, 12, 60, 200]))] + shared * (base % 2)
        for _ in range(12):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"n{rng.randrange(1000)}"
    texts += [texts[0].upper(), texts[1].replace(" ", "\n\t"), "", None, " ", "one", "ONE", "one two", "a a a a a a a", "a a a a a a"]
    return [(i, t, 1, "x") for i, t in zip(rng.sample(range(-20, 4000), len(texts)), texts)]


def plain(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text, *_ in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)})) if w]
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {doc: (len(s), label[doc]) for doc, s in sets.items()}


@pytest.mark.parametrize(("seed", "meeting"), [(1, None), (2, None), (3, 300)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, seed, meeting):
    if meeting:  # so small that meetings are dealt over several tasks
        monkeypatch.setattr(shingle_join, "MEETING_SHINGLES", meeting)
    rows = made_up_texts(seed)
    found = shingle_join.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain(rows)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    assert shingle_join.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(5, "a b c d e f", 1, "x")] * 2 + [(None, "a b c d e f", 1, "x")]
    found = shingle_join.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(5, 5)] * 2


def test_bitmaps_never_part_similar_sets():
    rng = np.random.default_rng(4)
    for size in [1, 2, 5, 63, 64, 65, 128, 129, 1000, 3000] * 5:
        first = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        shared = first[: shingle_join.needed(len(first))]
        second = np.unique(np.r_[shared, rng.integers(0, 1 << 63, rng.integers(0, size), np.uint64)])
        similar = 100 * len(shared) >= 80 * (len(first) + len(second) - len(shared))
        sets = [first, second, rng.integers(0, 1 << 63, size, np.uint64)]
        kept = shingle_join.may_be_similar(np.array([len(s) for s in sets]), [shingle_join.bitmap(s) for s in sets])
        assert kept[:2].all() or not similar
        assert size < 500 or not kept[2]


def test_an_id_with_several_texts_keeps_its_links(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words), 1, "x"), (1, " ".join(f"v{i}" for i in range(100)), 1, "x"), (2, " ".join([*words[:99], "z"]), 1, "x")]
    found = shingle_join.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(1, 1), (2, 1)}


def test_long_words_of_two_letters_are_told_apart(spark):
    # Two words of 1,024 letters whose sums of powers of any odd number are equal modulo 2**64.
    signs = [bin(i).count("1") % 2 for i in range(1024)]
    first, second = ("".join("ab"[s ^ flip] for s in signs) for flip in (0, 1))
    rows = [(1, " ".join([first] * 5), 1, "x"), (2, " ".join([second] * 5), 1, "x"), (3, " ".join([first] * 6), 1, "x")]
    found = shingle_join.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 2, 3: 1}
    kept = word_repeats.repeated_words(spark.createDataFrame([(1, "w " * 49 + first, 1, "x"), (2, "w " * 49 + second, 1, "x")], SCHEMA))
    assert [r.n_removed for r in kept.collect()] == [0, 0]
