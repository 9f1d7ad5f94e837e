"""Encoders, token files and packing against the tokenizers library and plain sums."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimspark.llm import encoding
from claimspark.llm.bpe import GuessedPieces, Merges, encode_texts, encoding_digests
from claimspark.llm.encoding import Pieces, read_tokenizer
from claimspark.llm.packing import pack, packing_plan
from claimspark.llm.token_store import read_tokens, token_positions, write_tokens

SCHEMA = "doc_id long, text string, ids string, part int"
# Made-up texts with private-use characters, as icon fonts leave them.
ICON_TEXTS = ["call \ue000 now", "a \ue000b, \ue000\ue000 c", "\ue000 a  b \ue000c", " \ue000", "\n\ue000 \uf8ff d"]


def tokenizer_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts(n: int) -> list[str | None]:
    rng = random.Random(5)
    letters = "abcdeéßÉ ÿ  \n\t'sS.,!<|>013½²́\x85\xa0\x1c中🙂İΣσ-_\"ª×"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(n)]
    words = ["thing", "Thinging", "unbelievable", "don't", "1234", "the,", "xqzt", "naïve"]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(900))) for _ in range(20)]
    return [*texts, None, "", " ", "a<|endoftext|>b c <|startoftext|>", "  a   b\n\n c \n d  ", "x" * 3000, *ICON_TEXTS]


@pytest.mark.parametrize(
    ("name", "make"), [("word_bpe_49k.json", GuessedPieces), ("word_bpe_49k.json", Pieces), ("byte_bpe_50k.json", Pieces)]
)
def test_ids_equal_the_library(name, make):
    definition = read_tokenizer(tokenizer_file(name))
    texts = [t or "" for t in made_up_texts(1500)]
    ids, lengths = make(definition).encode(texts)
    expected = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert [p.tolist() for p in np.split(ids, np.cumsum(lengths)[:-1])] == [e.ids for e in expected]


def test_words_of_every_script_reach_the_given_method():
    definition = read_tokenizer(tokenizer_file("word_bpe_49k.json"))
    pieces = Pieces(definition, lambda parts: [[7] for _ in parts])
    ids, _ = pieces.encode(["Ελλάς слово 中文 “quoted” €5 a<b e\u0301"])
    assert set(ids.tolist()) == {7}


def test_a_wrong_guess_is_noticed():
    merges = Merges(read_tokenizer(tokenizer_file("word_bpe_49k.json")))
    rng = random.Random(1)
    words = ["".join(rng.choice(["th", "er", "ing", "an", "o", "st", "e"]) for _ in range(5)) for _ in range(400)]
    exact = [merges.merge(merges.symbols(w + merges.end)) for w in words]
    assert [merges.guess(w) for w in words] != exact
    assert merges.encode(words) == exact


def test_very_long_words_take_seconds():
    definition = read_tokenizer(tokenizer_file("word_bpe_49k.json"))
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefghinorst") for _ in range(100_000)), "ab" * 50_000]
    started = time.monotonic()
    ids, lengths = GuessedPieces(definition).encode(words)
    assert time.monotonic() - started < 20
    expected = Tokenizer.from_str(definition).encode_batch(words, add_special_tokens=False)
    assert [p.tolist() for p in np.split(ids, np.cumsum(lengths)[:-1])] == [e.ids for e in expected]


def test_memory_starts_afresh_after_many_characters(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_CHARACTERS", 1000)
    pieces = Pieces(read_tokenizer(tokenizer_file("word_bpe_49k.json")))
    for i in range(20):
        pieces.encode([f"{'x' * 300}{i}"])
    assert len(pieces.slots) < 10


def test_texts_encode_and_decode_in_spark(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library, texts = Tokenizer.from_str(read_tokenizer(path)), made_up_texts(200)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "x", "x", 1)], SCHEMA)
    found = {r.doc_id: r for r in encode_texts(docs, path).collect()}
    digests = {r.doc_id: r for r in encoding_digests(docs, path).collect()}
    assert len(found) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (found[i].ids, found[i].decoded) == (ids, decoded)
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_token_files_keep_order_and_positions(spark, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    library, texts = Tokenizer.from_str(read_tokenizer(path)), made_up_texts(200)
    ids = random.Random(2).sample(range(-100, 9000), len(texts))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], SCHEMA)
    write_tokens(docs.repartition(3), f"{tmp_path}/tokens", path)
    found = token_positions(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect()
    start = 0
    assert len(found) == len(texts)
    for row, (doc, text) in zip(found, sorted(zip(ids, texts), key=lambda x: x[0])):
        tokens = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(row) == (doc, start, len(tokens), zlib.crc32(np.array(tokens, "<u4").tobytes()))
        start += len(tokens)
    some = sorted(ids)[5:9]
    assert sorted(r.doc_id for r in read_tokens(spark, f"{tmp_path}/tokens", some[0], some[-1]).collect()) == some


def test_windows_hold_every_token_once_with_little_room_left():
    rng = random.Random(3)
    for size, lengths in [(64, [rng.randrange(1, 300) for _ in range(500)]), (64, [64, 128, 1]), (4096, [1]), (8, []), (50, [30] * 40)]:
        windows = pack(lengths, size)
        held = sorted(p for w in windows for p in w)
        at = {}
        for doc, start, n in held:
            assert n > 0 and at.get(doc, 0) == start
            at[doc] = start + n
        assert at == dict(enumerate(lengths))
        assert all(sum(n for _, _, n in w) <= size for w in windows)
        assert len(windows) <= 1 + sum(lengths) / (size - 15)


def test_packing_plan_covers_each_document(spark):
    path, texts = tokenizer_file("word_bpe_49k.json"), made_up_texts(100)
    library = Tokenizer.from_str(read_tokenizer(path))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = packing_plan(docs, path, size=256).orderBy("doc_id", "start").collect()
    at, windows = {}, {}
    for r in rows:
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert r.start == at.get(r.doc_id, 0) and r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
        at[r.doc_id] = r.start + r.length
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(at) == len(texts)
    for pieces in windows.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert encoding_digests(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert packing_plan(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    write_tokens(none, f"{tmp_path}/none", tokenizer_file("byte_bpe_50k.json"))
    assert token_positions(spark, f"{tmp_path}/none").count() == 0
