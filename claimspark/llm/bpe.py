"""Byte-pair encoding by guess and check.

A word's tokens are first guessed: the longest token that fits, again and
again. A guess is the true encoding exactly if every two neighbours are, on
their own, encoded as those two tokens. That is looked up for all pairs of a
batch at once; a pair not seen before is tried by merging. Only words with an
incompatible pair are merged from their characters on.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimspark.llm.blocks import documents, read_documents
from claimspark.llm.encoding import Pieces, encoded, read_tokenizer, worker_pieces


class Merges:
    """A byte-pair vocabulary with word ends, and its merges in order of rank."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.end: str = model.get("end_of_word_suffix") or ""
        if not self.end:
            raise ValueError("the tokenizer's vocabulary must mark word ends")
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.tokens = [""] * (1 + max([*self.vocabulary.values(), *(t["id"] for t in parsed["added_tokens"])]))
        for token, i in self.vocabulary.items():
            self.tokens[i] = token
        for token in parsed["added_tokens"]:
            self.tokens[token["id"]] = token["content"]
        self.longest: dict[str, int] = {}
        for token in self.vocabulary:
            size = len(token.removesuffix(self.end)) or len(token)
            self.longest[token[:2]] = max(size, self.longest.get(token[:2], 1))
        self.known = np.empty(0, np.uint64)
        self.fits = np.empty(0, bool)

    def symbols(self, token: str) -> list[str]:
        """The characters of a token or word; a word end belongs to the last one."""
        if token.endswith(self.end) and len(token) > len(self.end):
            text = token[: -len(self.end)]
            return [*text[:-1], text[-1] + self.end]
        return list(token)

    def merge(self, symbols: list[str]) -> list[int]:
        """Join the pair of lowest rank, the leftmost first, until none is left.

        Pairs wait in a heap and symbols are linked to their neighbours, so a
        very long word takes little more time per character than a short one.
        """
        symbols, size = list(symbols), len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        waiting = [(rank, at) for at, pair in enumerate(zip(symbols, symbols[1:])) if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, at = heapq.heappop(waiting)
            right = after[at]
            # A pair one of whose symbols has been joined with another since has a different rank or none.
            if right == size or self.ranks.get((symbols[at], symbols[right])) != rank:
                continue
            symbols[at] += symbols[right]
            symbols[right] = ""
            after[at] = after[right]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < size:
                    found = self.ranks.get((symbols[left], symbols[after[left]]))
                    if found is not None:
                        heapq.heappush(waiting, (found, left))
        return [self.vocabulary[s] for s in symbols if s in self.vocabulary]

    def guess(self, word: str) -> list[int]:
        """The longest token at each place; the last one must hold the word end."""
        vocabulary, end, size, at, out = self.vocabulary, self.end, len(word), 0, []
        while at < size:
            reach = at + self.longest.get(word[at : at + 2], 1)
            last = vocabulary.get(word[at:] + end) if reach >= size else None
            if last is not None:
                out.append(last)
                return out
            upto = min(size - 1, reach)
            while upto > at and (token := vocabulary.get(word[at:upto])) is None:
                upto -= 1
            if upto == at:
                return []
            out.append(token)
            at = upto
        return out

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging two tokens' characters gives back just these two."""
        pairs = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        new = np.setdiff1d(pairs, self.known)
        if len(new):
            fits = []
            for pair in new.tolist():
                a, b = pair >> 32, pair & 0xFFFFFFFF
                fits.append(self.merge(self.symbols(self.tokens[a]) + self.symbols(self.tokens[b])) == [a, b])
            known = np.r_[self.known, new]
            order = np.argsort(known)
            self.known, self.fits = known[order], np.r_[self.fits, np.array(fits, bool)][order]
        return self.fits[np.searchsorted(self.known, pairs)]

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word, given in byte-level characters without word end."""
        guesses = [self.guess(word) for word in words]
        lengths = np.fromiter(map(len, guesses), np.int64, len(guesses))
        ids = np.fromiter((t for guess in guesses for t in guess), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        wrong = lengths == 0
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        if len(inside):
            bad = ~self.compatible(ids[inside], ids[inside + 1])
            wrong[owner[inside[bad]]] = True
        # A word that is one token has no pair to check: the token itself must come from merging.
        for i in np.flatnonzero(lengths == 1).tolist():
            token = guesses[i][0]
            if token not in self.whole:
                self.whole[token] = self.merge(self.symbols(self.tokens[token])) == [token]
            wrong[i] = not self.whole[token]
        for i in np.flatnonzero(wrong).tolist():
            guesses[i] = self.merge(self.symbols(words[i] + self.end))
        return guesses

    @property
    def whole(self) -> dict[int, bool]:
        return self.__dict__.setdefault("_whole", {})

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by spaces, special ones included, as for any tokenizer without a decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


class GuessedPieces(Pieces):
    """Pieces of text encoded by guess and check."""

    def __init__(self, definition: str):
        self.merges = Merges(definition)
        super().__init__(definition, self.merges.encode)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` and the text ``decoded`` from them, for a tokenizer file with word ends.

    Special tokens that a text spells out keep their ids; none are added. A
    null text counts as empty and has no ids. Rows without a ``doc_id`` are
    left out.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = worker_pieces(definition.value, GuessedPieces)
        for doc_ids, ids, lengths in encoded(batches, pieces):
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), pa.array(ids.astype(np.int32)))
            texts = [pieces.merges.decode(part.tolist()) for part in np.split(ids, np.cumsum(lengths)[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids), lists, pa.array(texts)], ["doc_id", "ids", "decoded"])

    return documents(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of ids, and digests of the ids and of the text decoded from them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.asarray(x.values, np.uint32).tobytes() if x.values else b"" for x in batch["ids"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(x.as_buffer()).hexdigest() for x in batch["decoded"].cast(pa.binary())],
            })

    return encode_texts(docs, tokenizer).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encoding_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the texts of ``documents`` with the word tokenizer in ``$TOKENIZER_DIR``."""
    return encoding_digests(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
