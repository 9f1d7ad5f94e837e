"""Repeated byte strings and word passages against plain searches over small made-up texts."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from claimspark.llm import byte_repeats, word_repeats
from claimspark.llm.blocks import unpacked
from claimspark.llm.repeats import BLOCKS, compare_blocks, fetch_edges, send_blocks

SCHEMA = "doc_id long, text string, bucket string, start int"


def made_up_texts(seed: int, n: int = 60) -> list[tuple]:
    """Random words with copied passages, runs of one word, odd white space, copies, empty and null texts."""
    rng = random.Random(seed)
    vocabulary = ["a", "bb", "cé", "the", "of", "zebra", "x" * 30, "ü!", "9"]
    
    def word() -> str:
        return rng.choice(vocabulary) if rng.random() < 0.8 else f"w{rng.randrange(500)}"

    passages = [[word() for _ in range(rng.randrange(20, 130))] for _ in range(6)]
    passages += [["a"] * rng.randrange(45, 120) for _ in range(3)] + [["a", "bb"] * 40]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randrange(5)):
            parts += [word() for _ in range(rng.randrange(60))]
            passage = rng.choice(passages)
            low = rng.randrange(len(passage) // 3)
            parts += passage[low : len(passage) - rng.randrange(len(passage) // 3)]
        texts.append("".join(p + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for p in parts))
    texts += [texts[3], texts[4], "", None, " \n", "short"]
    ids = rng.sample(range(-50, 5000), len(texts))
    return [(i, t, "other", 7) for i, t in zip(ids, texts)]


def plain_byte_repeats(rows: list[tuple], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\x01" * length
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def plain_word_repeats(rows: list[tuple], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        gone = [False] * len(words)
        for i, window in enumerate(windows):
            if window in seen:
                gone[i : i + length] = [True] * length
        seen.update(windows)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        out[doc_id] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_byte_repeats_equal_a_plain_search(spark, seed):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r[0]: tuple(r)[1:] for r in byte_repeats.repeated_bytes(docs).collect()}
    assert found == plain_byte_repeats(rows, 100)


@pytest.mark.parametrize("seed", [1, 2])
def test_word_repeats_equal_a_plain_search(spark, seed):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r[0]: tuple(r)[1:] for r in word_repeats.repeated_words(docs).collect()}
    assert found == plain_word_repeats(rows, 50)


def texts_around_a_line(n: int) -> list[tuple]:
    """Made-up texts that share a run of 45 words, 89 bytes long, amid different words; a few texts share more."""
    rng = random.Random(8)
    line = " ".join("abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHI")

    def some() -> str:
        return " ".join(f"{rng.randrange(10 ** 6)}" for _ in range(30))

    ends = [(some(), some()) for _ in range(5)]
    parts = [rng.choice(ends) if i % 7 == 0 else (some(), some()) for i in range(n)]
    return [(i, f"{a} {line} {b}", "other", 7) for i, (a, b) in enumerate(parts)]


def test_repeats_around_a_common_line_equal_a_plain_search(spark):
    rows = texts_around_a_line(900)
    # The line is common in one partition and rarer in the other.
    many, few = (spark.createDataFrame(part, SCHEMA).coalesce(1) for part in (rows[40:], rows[:40]))
    docs = many.union(few)
    assert {r[0]: tuple(r)[1:] for r in byte_repeats.repeated_bytes(docs).collect()} == plain_byte_repeats(rows, 100)
    assert {r[0]: tuple(r)[1:] for r in word_repeats.repeated_words(docs).collect()} == plain_word_repeats(rows, 50)


@pytest.mark.parametrize("window", [byte_repeats._window(100), word_repeats._window(50)])
def test_windows_around_a_common_line_are_spread(window):
    rows, buckets = texts_around_a_line(2000), 9
    docs = pa.table({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows]})

    def part(table: pa.Table, bucket: int) -> pa.Table:
        return table.filter(pc.equal(table["bucket"], bucket))

    sent = pa.Table.from_batches(send_blocks(window, buckets)(iter(docs.to_batches())))
    edges = pa.concat_tables(compare_blocks(window, buckets)(part(sent, b)) for b in range(buckets))
    texts = [docs.filter(pa.array([r[0] % buckets == b for r in rows])) for b in range(buckets)]
    found = pa.concat_tables(fetch_edges(window, buckets)(texts[b], part(edges, b)) for b in range(buckets))
    sizes = [int(unpacked(part(found, b), BLOCKS)["count"].sum()) for b in range(buckets)]
    assert 0 < max(sizes) < 1.5 * sum(sizes) / buckets


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert byte_repeats.repeated_bytes(none).count() == 0
    assert word_repeats.repeated_words(none).count() == 0
    rows = [(None, "x " * 200, "other", 7), (1, "x " * 200, "other", 7)]
    assert [r.doc_id for r in word_repeats.repeated_words(spark.createDataFrame(rows, SCHEMA)).collect()] == [1]


def test_texts_keep_what_is_not_repeated(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, f"one\n{passage}", "", 0), (2, f"two\n{passage} end", "", 0), (3, "three\n\nwords here", "", 0)]
    found = {r.doc_id: r.text for r in word_repeats.without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: rows[0][1], 2: "two end", 3: rows[2][1]}
    cut = {r.doc_id: r.text for r in byte_repeats.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert cut == {1: rows[0][1], 2: "two end", 3: rows[2][1]}
