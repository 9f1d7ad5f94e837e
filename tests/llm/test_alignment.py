"""Alignments against a plain walk over the tokens of the libraries themselves."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from claimspark.llm import alignment
from claimspark.llm.encoding import byte_characters

SCHEMA = "doc_id long, text string, key string, copies long"
TEXTS = [
    None, "", " ", "a", "Hello world, the thing isn't done.", "Hello world, the thing isn't done.", "  two  spaces\n\nand\tlines ",
    "<|endoftext|> and </s> <s> <unk> <0x41>", "a▁b", "naïve café über", "日本語 \U0001f600 x", "\x00 \x1f", "Aﬁ Å",
    "word " * 3000, "x" * 5000, "12345 67 $%&", "Hello world",
]


@pytest.fixture()
def files() -> tuple[str, str]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain(rows: list[tuple], files: tuple[str, str]) -> tuple[set[tuple], dict]:
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    byte = {c: i for i, c in enumerate(byte_characters())}

    def piece(i: int) -> bytes:
        text = second.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if second.is_byte(i) else text.replace("▁", " ").encode()

    found, counts = [], Counter()
    for doc, text, *_ in rows:
        spelled = b" " + (text or "").encode()
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, piece(i)) for i in second.encode(text)] if text else []
        if any(b"".join(t for _, t in side) != spelled for side in (a, b)):
            a, b = [], []
        groups, links, i, j, end_a, end_b = [], [], 0, 0, 0, 0
        while i < len(a):
            low_i, low_j = i, j
            while i == low_i or end_a != end_b:
                if end_a <= end_b:
                    end_a, i = end_a + len(a[i][1]), i + 1
                else:
                    end_b, j = end_b + len(b[j][1]), j + 1
            groups.append(",".join(str(t) for t, _ in a[low_i:i]) + "|" + ",".join(str(t) for t, _ in b[low_j:j]))
            links.append((a[i - 1][0], b[j - 1][0]))
        counts.update(links)
        found.append((doc, len(a), len(b), groups, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return {
        (doc, a, b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for doc, a, b, groups, links in found
    }, counts


def test_alignments_equal_a_plain_walk(spark, files):
    rows = [(i, text, "own", -1) for i, text in enumerate(TEXTS)]
    expected, counts = plain(rows, files)
    found = alignment.align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(4), *files)
    assert {tuple(r) for r in found.texts.collect()} == expected
    assert {(r.a, r.b): r["count"] for r in found.pairs.collect()} == counts


def test_documents_of_an_extract(spark, sf0001, files):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    found = alignment.align_tokenizers(spark.read.parquet(f"{sf0001}/documents.parquet"), *files)
    assert {tuple(r) for r in found.texts.collect()} == plain(rows, files)[0]


def test_empty_table_repeated_rows_and_missing_ids(spark, files):
    assert alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), *files).texts.count() == 0
    rows = [(1, "one text", "", 0), (1, "one text", "", 0), (None, "one text", "", 0), (2, None, None, None)]
    found = alignment.align_tokenizers(spark.createDataFrame(rows, SCHEMA), *files, digests=True).texts.collect()
    assert sorted((r.doc_id, r.count_sum, len(r.groups)) for r in found) == [(1, 4, 64), (1, 4, 64), (2, 0, 0)]
