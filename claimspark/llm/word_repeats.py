"""Repeated passages: remove words that another document already holds in the same long run of words.

Texts are recompressed: in each round, runs of one symbol and then pairs of
symbols get a new name. A name is a fingerprint of what it stands for, so all
tasks give equal pairs equal names without asking each other, and whether two
symbols join depends on those two alone. Equal passages therefore end up with
equal symbols everywhere but near their ends. One shared symbol high up reveals
a long repeat, which :mod:`claimspark.llm.repeats` then verifies word by word.

How near the ends: a symbol at the edge may join with one outside, which loses
at most the longest symbol of that step less one word. The window leaves that
margin on both sides and still holds a whole symbol.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from claimspark.llm.blocks import Spans, Texts, byte_values, documents, group_starts, mix, read_documents, words
from claimspark.llm.repeats import NO_MARK, Tokens, Window, remove_repeats

# The longest run and the longest pair, in words, that each round may name.
ROUNDS = ((2, 4), (4, 8))
MARGIN = sum(run + pair - 2 for run, pair in ROUNDS)
LONGEST = ROUNDS[-1][1]


def name_runs(names: np.ndarray, starts: np.ndarray, doc: np.ndarray, total: int, longest: int) -> np.ndarray:
    """Which symbols begin a new symbol once runs of at most ``longest`` words are joined."""
    first = group_starts(names, doc)
    lead = np.flatnonzero(first)
    ends = np.r_[starts[lead[1:]], total]
    short = ends - starts[lead] <= longest
    return first | ~short[np.cumsum(first) - 1]


def name_pairs(names: np.ndarray, starts: np.ndarray, doc: np.ndarray, total: int, longest: int, salt: int) -> np.ndarray:
    """Which symbols begin a new symbol once left symbols join the right symbols after them.

    A fingerprint's bit makes each symbol left or right, so pairs never overlap.
    """
    left = (mix(names + np.uint64(salt)) & np.uint64(1)).astype(bool)
    ends = np.r_[starts[1:], total]
    joins = left[:-1] & ~left[1:] & (doc[:-1] == doc[1:]) & (ends[1:] - starts[:-1] <= longest)
    return np.r_[True, ~joins] if len(names) else np.empty(0, bool)


def recompress(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols left after all rounds: their names and the words they start at.

    A name is the fingerprint of the words a symbol stands for.
    """
    spans, total = Spans(hashes), len(hashes)
    starts, names = np.arange(total), hashes
    for salt, (run, pair) in enumerate(ROUNDS, 1):
        for keep in (
            lambda: name_runs(names, starts, doc[starts], total, run),
            lambda: name_pairs(names, starts, doc[starts], total, pair, salt),
        ):
            starts = starts[keep()]
            names = spans.of(starts, np.r_[starts[1:], total]) if len(starts) else hashes
    return names, starts


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint of every word, and each document's bounds in words."""
    starts, ends, bounds = words(texts)
    return Spans(byte_values(texts.data)).of(starts, ends), bounds


def word_tokens(texts: Texts) -> Tokens:
    hashes, bounds = word_hashes(texts)
    names, starts = recompress(hashes, np.repeat(np.arange(len(texts.ids)), np.diff(bounds)))
    marks = np.full(len(hashes), NO_MARK, np.uint64)
    marks[starts] = names
    return Tokens(hashes, marks, bounds)


def _kept(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    found = text.split()
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(found)]
    kept = [word for a, b in zip(starts, ends) for word in found[a:b]] if spans else found
    return len(found), len(found) - len(kept), b" ".join(kept)


def _summary(text: bytes, spans: list[tuple[int, int]]) -> tuple:
    n_words, n_removed, kept = _kept(text, spans)
    return n_words, n_removed, hashlib.sha256(kept).hexdigest()


def _text(text: bytes, spans: list[tuple[int, int]]) -> tuple:
    if not spans:
        return 0, text.decode("utf-8")
    return _kept(text, spans)[1], _kept(text, spans)[2].decode("utf-8")


def _window(length: int) -> Window:
    zone = length - 2 * MARGIN - LONGEST + 1
    if zone < LONGEST:
        raise ValueError(f"the window must be at least {2 * MARGIN + 2 * LONGEST - 1} words")
    return Window(length, MARGIN, zone, word_tokens, lambda texts: word_hashes(texts)[0], inside=False)


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Texts without the words of any ``length``-word window that a document with a smaller ``doc_id`` also holds.

    Words are separated by ASCII white space and compared unchanged; windows
    are judged on the input and never cross documents. Returns ``doc_id``,
    ``n_removed`` and ``text``: unchanged where nothing was removed, else the
    words that stay, joined by one space. A null text counts as empty; rows
    without a ``doc_id`` are left out; rows that repeat both id and text get
    equal results.
    """
    schema = "n_removed long, text string"
    return remove_repeats(documents(docs), _window(length), np.uint64, _text, schema, "word-repeats")


def repeated_words(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document, how many words :func:`without_repeated_passages` removes, and a digest of those that stay."""
    schema = "n_words long, n_removed long, kept_sha256 string"
    return remove_repeats(documents(docs), _window(length), np.uint64, _summary, schema, "word-repeats")


def repeated_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of ``documents`` covered by a 50-word window that a document with a smaller id holds."""
    return repeated_words(read_documents(spark, folder))
