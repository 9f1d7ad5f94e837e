"""Token ids of whole texts, with each distinct piece of text encoded once per worker process.

The tokenizers treated here never join what a lone space separates. Texts are
therefore cut at spaces, and the ids of a piece are remembered: natural text
repeats most of its words, so looking pieces up is many times faster than
encoding texts whole, with the same ids. In simple texts punctuation is cut off
as well, so that a word is one piece wherever it stands.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

# Pieces remembered by one worker, and the characters they may have together; beyond either the memory starts afresh.
REMEMBERED = 600_000
REMEMBERED_CHARACTERS = 1 << 24
# Pieces in which normalisation is lower-casing at most, and no special token can hide: cut without the library.
_PLAIN = re.compile(r"[ ]?[!-;=-~\xc0-\xff]+")
# White space that Python splits at, but tokenizers don't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE = re.compile("[\t-\r \x85\xa0  -     　]+")
# Texts of Latin letters, digits and punctuation, without the apostrophes that make parts of their own.
_SIMPLE = re.compile(r"[\t-\r !-&(-^`-~\xc0-\xd6\xd8-\xf6\xf8-\xff]*")
_PUNCTUATION = re.compile(r"[!-&(-/:-@\[-^`{-~]+")
_AFTER_WORD = re.compile(r"(?<=[0-9A-Za-z\xc0-\xff])[!-&(-/:-@\[-^`{-~]+")
# Stands before a piece that no space precedes; what follows a lone space never begins with white space.
_NO_SPACE = "\n"
_DOUBLE_WHITE = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_tokenizer(path: str) -> str:
    """The definition of a tokenizer file, without truncation and padding."""
    return json.dumps(json.loads(Path(path).read_text(encoding="utf-8")) | {"truncation": None, "padding": None})


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all others for the
    characters from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = itertools.count(0x100)
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


_BYTE_CHARACTERS = dict(enumerate(byte_characters()))
_SHOWN_SPACE = _BYTE_CHARACTERS[0x20]


def shown(text: str) -> str:
    """A text's UTF-8 bytes as the characters that stand for them."""
    return text.encode("utf-8", "surrogatepass").decode("latin-1").translate(_BYTE_CHARACTERS)


class Pieces:
    """Encodes texts piece by piece.

    ``encode_parts`` gives the ids of each of some words: what the tokenizer's
    pattern cuts a piece into, in byte-level characters. By default that is
    the tokenizer's own model.
    """

    def __init__(self, definition: str, encode_parts: Callable[[list[str]], list[list[int]]] | None = None):
        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        # With word ends in the vocabulary, white space is dropped and letters are lower-cased.
        self.drops_space = bool(parsed["model"].get("end_of_word_suffix"))
        steps = parsed["pre_tokenizer"].get("pretokenizers", [parsed["pre_tokenizer"]])
        found = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        self.pattern = regex.compile(found[0] if found else _WORDS)
        self.special = [token["content"] for token in parsed.get("added_tokens", [])]
        self.encode_parts = encode_parts or self._library
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.characters = 0
        self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _library(self, parts: list[str]) -> list[list[int]]:
        tokenize = self.tokenizer.model.tokenize
        return [[t.id for t in tokenize(part)] for part in parts]

    def _parts(self, piece: str) -> list[str] | None:
        """What the tokenizer encodes of a piece, in byte-level characters; None if that takes the whole tokenizer."""
        if piece.isascii() and piece.isalpha():
            return [piece.lower()] if self.drops_space else [_SHOWN_SPACE + piece]
        text = self._text(piece)
        if not _PLAIN.fullmatch(text):
            normalizer = self.tokenizer.normalizer
            plain = normalizer.normalize_str(text) if normalizer else text
            if any(token in text or token in plain for token in self.special):
                return None
            return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]
        return [shown(part) for part in self.pattern.findall(text.lower() if self.drops_space else text)]

    def _text(self, piece: str) -> str:
        """The text that a piece stands for."""
        return piece if self.drops_space else piece[1:] if piece[:1] == _NO_SPACE else " " + piece

    def _learn(self, pieces: list[str]) -> None:
        cut = [self._parts(piece) for piece in pieces]
        encoded = iter(self.encode_parts([part for parts in cut if parts for part in parts]))
        ids = [
            self.tokenizer.encode(self._text(piece), add_special_tokens=False).ids if parts is None
            else next(encoded) if len(parts) == 1 else [t for _ in parts for t in next(encoded)]
            for piece, parts in zip(pieces, cut)
        ]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.slots.update(zip(pieces, itertools.count(len(self.slots))))
        self.characters += sum(map(len, pieces))
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(lengths) - lengths]
        self.lengths = np.r_[self.lengths, lengths]
        self.ids = np.r_[self.ids, np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(lengths.sum()))]

    def _cut(self, text: str) -> list[str]:
        """The pieces of a text. Where space counts, each follows a space unless it begins with a mark."""
        simple = _SIMPLE.fullmatch(text) and "<|" not in text
        if self.drops_space:
            if simple:
                return _PUNCTUATION.sub(r" \g<0> ", text.lower()).split()
            return text.split() if not _SEPARATORS.search(text) else [p for p in _WHITE.split(text) if p]
        if not text:
            return []
        if _DOUBLE_WHITE.search(text):
            first, *rest = _LONE_SPACE.split(text)
        else:
            first, *rest = (_AFTER_WORD.sub(rf" {_NO_SPACE}\g<0>", text) if simple else text).split(" ")
        return [_NO_SPACE + first, *rest] if first else rest

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of each."""
        cut = [self._cut(text) for text in texts]
        pieces = list(itertools.chain.from_iterable(cut))
        if len(self.slots) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            self._forget()
        slots = np.fromiter(map(self.slots.get, pieces, itertools.repeat(-1)), np.int64, len(pieces))
        unknown = np.flatnonzero(slots < 0).tolist()
        if unknown:
            self._learn(list({pieces[i] for i in unknown}))
            slots[unknown] = [self.slots[pieces[i]] for i in unknown]
        lengths = self.lengths[slots]
        before = np.cumsum(lengths) - lengths
        ids = self.ids[np.arange(int(lengths.sum())) + np.repeat(self.starts[slots] - before, lengths)]
        bounds = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum([len(c) for c in cut], dtype=np.int64)]]
        return ids, np.diff(bounds)


_PIECES: dict[object, Pieces] = {}


def worker_pieces(definition: str, make: Callable[[str], Pieces] = Pieces) -> Pieces:
    """This worker process's encoder for a tokenizer, kept between tasks."""
    key = (hash(definition), make)
    if key not in _PIECES:
        _PIECES[key] = make(definition)
    return _PIECES[key]


def encoded(batches: Iterator[pa.RecordBatch], pieces: Pieces, upto: int = 2 << 20) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """The document ids, token ids and token counts of about ``upto`` bytes of text at a time, in order."""
    for batch in batches:
        at = 0
        while at < len(batch):
            end, size = at, 0
            while end < len(batch) and size < upto:
                size += len(batch["text"][end].as_py() or "")
                end += 1
            part = batch.slice(at, end - at)
            yield part["doc_id"].to_pylist(), *pieces.encode([t or "" for t in part["text"].to_pylist()])
            at = end
