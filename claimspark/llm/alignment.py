"""How two tokenizers cut the same texts: where both end a token, and which tokens they end there.

Texts are shuffled whole, so that each distinct one is tokenised and aligned
once, however often it occurs; its copies only weigh its links. Token bytes are
compared by their offsets in the text. A link is a token of each tokenizer that
end at the same byte. One of the two is then the tail of the other, so the
number of different links is bounded by the vocabularies (some hundred thousand
for usual ones), and their counts fit in every task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.blocks import documents, group_starts, materialize, read_documents
from claimspark.llm.encoding import Pieces, byte_characters, read_tokenizer, worker_pieces

# Bytes of text aligned at once inside a task; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_ALIGNED = "key binary, copies long, n_a long, n_b long, n_groups long, groups string, links binary"


class Alignment(NamedTuple):
    """``texts``: a row per document with its measures. ``pairs``: linked token ids and how often they are linked."""

    texts: DataFrame
    pairs: DataFrame


def _without_special(definition: str) -> Pieces:
    """An encoder that takes the strings of special tokens for plain text."""
    pieces = Pieces(definition)
    pieces.tokenizer.encode_special_tokens = True
    pieces.special = []
    return pieces


class Aligner:
    """Aligns the tokens of a byte-level tokenizer with those of a SentencePiece model."""

    def __init__(self, definition: str, model: bytes):
        self.first = worker_pieces(definition, _without_special)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte = {c: i for i, c in enumerate(byte_characters())}
        vocabulary = self.first.tokenizer.get_vocab()
        first = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            first[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        second = [
            bytes([int(self.second.id_to_piece(i)[1:-1], 16)]) if self.second.is_byte(i)
            else self.second.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.second.get_piece_size())
        ]
        self.bytes = [np.array(tokens, object) for tokens in (first, second)]
        self.sizes = [np.array([len(t) for t in tokens], np.int64) for tokens in (first, second)]
        # A link is one number: the first token's id times the size of the second vocabulary, plus the second's id.
        self.range = len(second)
        self.kind = np.uint32 if len(first) * len(second) <= 1 << 32 else np.int64
        # Each id as it is written inside a group and at its end.
        self.names = np.array(
            [f"{i}{mark}" for tokens, marks in ((first, ",|"), (second, ",;")) for mark in marks for i in range(len(tokens))], object
        )

    def tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of all texts by each tokenizer, and the number of each text: none where the tokens don't spell the text."""
        ids, count = self.first.encode([" " + text for text in texts])
        first = np.split(ids.astype(np.int64), np.cumsum(count)[:-1])
        second = [np.array(found, np.int64) for found in self.second.encode(texts, num_threads=1)]
        for i, text in enumerate(texts):
            spelled = b" " + text.encode("utf-8", "surrogatepass")
            if any(b"".join(self.bytes[side][found[i]].tolist()) != spelled for side, found in enumerate((first, second))):
                first[i] = second[i] = np.empty(0, np.int64)
        return [(np.concatenate(found), np.array([len(f) for f in found])) for found in (first, second)]

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], np.ndarray]:
        """Of each text: its tokens by each tokenizer, its groups, and these written out; and the links of all, in order."""
        (a, n_a), (b, n_b) = self.tokens(texts)
        # Both tokenizers spell the same bytes, so their offsets agree over all texts together.
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        last_a, last_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        links = (a[last_a] * self.range + b[last_b]).astype(self.kind)
        n_groups = np.diff(np.searchsorted(last_a, np.r_[0, np.cumsum(n_a)]))
        # Written in order of groups, first the tokens of one side, then those of the other.
        size_a, size_b = np.diff(np.r_[-1, last_a]), np.diff(np.r_[-1, last_b])
        closes_a, closes_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        closes_a[last_a] = closes_b[last_b] = True
        written = np.empty(len(a) + len(b), np.int64)
        many_a, many_b = len(self.sizes[0]), len(self.sizes[1])
        before_b = np.cumsum(size_b) - size_b
        written[np.arange(len(a)) + np.repeat(before_b, size_a)] = a + many_a * closes_a
        written[np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)] = 2 * many_a + b + many_b * closes_b
        names, at = self.names[written], np.r_[0, np.cumsum(n_a + n_b)].tolist()
        groups = ["".join(names[low:high].tolist())[:-1] for low, high in zip(at, at[1:])]
        return n_a, n_b, n_groups, groups, links


def _align_texts(tokenizer, model, digests: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer.value, model.value)
        for batch in batches:
            size = np.cumsum(batch["size"].to_numpy())
            low = 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(size, (size[low - 1] if low else 0) + SLICE_BYTES, "right")))
                part = batch.slice(low, high - low)
                n_a, n_b, n_groups, groups, links = aligner.align(part["text"].to_pylist())
                if digests:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                at = np.r_[0, np.cumsum(n_groups)].tolist()
                yield pa.RecordBatch.from_pydict({
                    "key": part["key"], "copies": part["copies"], "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "groups": groups,
                    "links": [links[i:j].tobytes() for i, j in zip(at, at[1:])],
                })
                low = high

    return run


def _unpack(cells: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The links of several texts, and the number of each."""
    parts = [np.frombuffer(cell.as_buffer(), kind) for cell in cells]
    return np.concatenate([np.empty(0, kind), *parts]).astype(np.int64), np.array([len(p) for p in parts], np.int64)


def _add_up(links: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(links, kind="stable")
    links, counts = links[order], counts[order]
    lead = np.flatnonzero(group_starts(links))
    return links[lead], np.add.reduceat(counts, lead) if len(lead) else counts


def _count_links(kind: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for low in range(0, len(batch), 1024):
                part = batch.slice(low, 1024)
                found, number = _unpack(part["links"], kind)
                found, weight = _add_up(found, np.repeat(part["copies"].to_numpy(), number))
                links, counts = _add_up(np.r_[links, found], np.r_[counts, weight])
        yield pa.RecordBatch.from_pydict({"link": links, "count": counts})

    return run


def _measure(counts, kind: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = counts.value
        for batch in batches:
            sums, bests, numbers = [], [], []
            for low in range(0, len(batch), 1024):
                found, number = _unpack(batch["links"].slice(low, 1024), kind)
                at = np.searchsorted(known, found)
                upto = np.r_[0, np.cumsum(number)]
                numbers.append(number)
                sums.append(np.diff(np.r_[0, np.cumsum(count[at])][upto]))
                bests.append(np.diff(np.r_[0, np.cumsum(best[at])][upto]))
            plain = [batch[name] for name in ("key", "n_a", "n_b", "n_groups", "groups")]
            yield pa.RecordBatch.from_arrays(
                [*plain, *(pa.array(np.concatenate(column).astype(np.int64)) for column in (numbers, bests, sums))],
                ["key", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"],
            )

    return run


def _key(text: Column) -> Column:
    """What joins a document with its text. Documents without text keep apart."""
    return F.when(F.length(text) > 0, F.unhex(F.sha2(text, 256))).otherwise(F.col("doc_id").cast("string").cast("binary"))


def align_tokenizers(docs: DataFrame, tokenizer: str, model: str, digests: bool = False) -> Alignment:
    """Align the tokens of a byte-level ``tokenizer`` file with those of a SentencePiece ``model``, for every document.

    The first tokenizer encodes a space and the text, as the second puts a
    space before it by itself. ``n_a`` and ``n_b`` count tokens, ``n_groups``
    the shortest stretches that begin and end between tokens of both,
    ``n_links`` the links, ``n_best`` those links whose pair is the most
    frequent of all with that second token, ties included, and ``count_sum``
    adds up how often the links' pairs occur among all documents. ``groups``
    writes the alignment out as ``a1,a2|b1;a3|b2,b3``, or as its SHA-256 with
    ``digests=True``. Null and empty texts, and texts that the tokens of one
    side don't spell byte by byte, have no tokens. Rows without a ``doc_id``
    are left out; repeated rows count as often as they stand there.
    """
    spark = docs.sparkSession
    docs = documents(docs)
    files = read_tokenizer(tokenizer), Path(model).read_bytes()
    definition, proto, aligner = *map(spark.sparkContext.broadcast, files), Aligner(*files)
    distinct = docs.where(F.length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))
    distinct = distinct.select(F.unhex(F.sha2("text", 256)).alias("key"), "copies", "text", F.octet_length("text").alias("size"))
    aligned = materialize(distinct.mapInArrow(_align_texts(definition, proto, digests), _ALIGNED), "aligned-texts")
    pairs = materialize(
        aligned.select("copies", "links").mapInArrow(_count_links(aligner.kind), "link long, count long").groupBy("link").agg(F.sum("count").alias("count")),
        "linked-tokens",
    )
    # Bounded by the vocabularies: one token of a pair is the tail of the other.
    found = pairs.toArrow()
    known, count = _add_up(found["link"].to_numpy(), found["count"].to_numpy())
    highest = np.zeros(aligner.range, np.int64)
    np.maximum.at(highest, known % aligner.range, count)
    told = spark.sparkContext.broadcast((known, count, count == highest[known % aligner.range]))
    measured = aligned.drop("copies").mapInArrow(
        _measure(told, aligner.kind), "key binary, n_a long, n_b long, n_groups long, groups string, n_links long, n_best long, count_sum long"
    )
    joined = docs.select("doc_id", _key(F.col("text")).alias("key")).join(measured, "key", "left")
    texts = joined.select(
        "doc_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in MEASURES), F.coalesce("groups", F.lit("")).alias("groups")
    )
    return Alignment(texts, pairs.select(F.expr(f"link div {aligner.range}").alias("a"), (F.col("link") % aligner.range).alias("b"), "count"))


def aligned_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level and the SentencePiece tokenizer in ``$TOKENIZER_DIR`` over ``documents``."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_documents(spark, folder), *files, digests=True).texts.withColumnRenamed("groups", "groups_sha256")
