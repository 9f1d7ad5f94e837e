"""Repeated byte strings: remove every stretch of text that already stood somewhere earlier.

The suffixes of all texts are sorted from the most significant digit on, only
as deep as the threshold: suffixes that agree that far are repeated windows.
Most suffixes need no sorting at all, because :mod:`claimspark.llm.repeats`
settles whole blocks of them by anchors and sorts only those at the edges of
repeated passages.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from claimspark.llm.blocks import Spans, Texts, byte_values, documents, read_documents
from claimspark.llm.repeats import NO_MARK, Tokens, Window, remove_repeats

# Bytes whose fingerprint marks a place; the shorter, the fewer anchors but the more chance repeats.
MARK_BYTES = 40


def byte_tokens(texts: Texts) -> Tokens:
    values = byte_values(texts.data)
    marks = np.full(len(values), NO_MARK, np.uint64)
    marks[: max(0, len(values) - MARK_BYTES + 1)] = Spans(values).every(MARK_BYTES)
    return Tokens(values, marks, texts.bounds)


def _kept(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    if not spans:
        return text
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(text)]
    return b"".join(text[a:b] for a, b in zip(starts, ends))


def _summary(text: bytes, spans: list[tuple[int, int]]) -> tuple:
    kept = _kept(text, spans)
    return len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()


def _text(text: bytes, spans: list[tuple[int, int]]) -> tuple:
    return (_kept(text, spans).decode("utf-8", "ignore"), spans)


def _window(length: int) -> Window:
    if length <= MARK_BYTES:
        raise ValueError(f"the threshold must be over {MARK_BYTES} bytes")
    return Window(length, 0, length - MARK_BYTES + 1, byte_tokens, lambda texts: texts.data, inside=True)


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Texts without the bytes of any ``length``-byte string that also starts earlier.

    Earlier is a smaller ``doc_id``, or an earlier place in the same document.
    Strings are judged on the input, may overlap, and never cross documents.
    Returns ``doc_id``, ``text`` (bytes that no longer form a character are
    left out) and ``removed``, the maximal removed spans in bytes. A null text
    counts as empty; rows without a ``doc_id`` are left out; rows that repeat
    both id and text get equal results.
    """
    schema = "text string, removed array<struct<start:int,end:int>>"
    return remove_repeats(documents(docs), _window(length), np.uint8, _text, schema, "byte-repeats")


def repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per document, how much :func:`without_repeats` removes, and a digest of the bytes that stay."""
    schema = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return remove_repeats(documents(docs), _window(length), np.uint8, _summary, schema, "byte-repeats")


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of ``documents`` covered by a 100-byte string that occurs earlier."""
    return repeated_bytes(read_documents(spark, folder))
