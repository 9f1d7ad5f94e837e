"""Packing: documents laid into training windows of fixed size with little padding.

Best-fit decreasing: a document longer than a window is first cut into full
windows; what remains of each is placed, longest first, in the open window
whose free room fits it most tightly. A segment tree over the amounts of free
room finds that window. Room still free at the end is filled from the emptiest
windows, whose documents are cut for it. Every task packs its own documents,
so each may leave one window partly empty.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from claimspark.llm.blocks import documents, read_documents
from claimspark.llm.encoding import encoded, read_tokenizer, worker_pieces

# Room that is not worth cutting a document for.
SHORTEST_CUT = 16

Piece = tuple[int, int, int]  # document, first token, number of tokens


class Rooms:
    """Open windows by free room; finds the tightest that fits."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: dict[int, list[int]] = defaultdict(list)

    def _add(self, room: int, by: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the free room and number of the tightest window with ``least`` room."""
        at = least + self.leaves
        if not self.count[at]:
            # Up to the first parent with a filled right side, then down its left edge.
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._add(room, -1)
        return room, self.windows[room].pop()


def pack(lengths: list[int], size: int) -> list[list[Piece]]:
    """Windows of at most ``size`` tokens holding every token of documents of the given lengths once."""
    full = [[(doc, at, size)] for doc, n in enumerate(lengths) for at in range(0, n - size + 1, size)]
    rest = sorted(((doc, n - n % size, n % size) for doc, n in enumerate(lengths) if n % size), key=lambda p: -p[2])
    rooms, windows = Rooms(size), []
    for piece in rest:
        room, at = rooms.take(piece[2]) or (size, len(windows))
        if at == len(windows):
            windows.append([])
        windows[at].append(piece)
        rooms.put(room - piece[2], at)
    return full + _fill_up(windows, size)


def _fill_up(windows: list[list[Piece]], size: int) -> list[list[Piece]]:
    """Move pieces of the emptiest windows, cut to measure, into the room left in the fullest."""
    windows = sorted(windows, key=lambda w: -sum(n for _, _, n in w))
    at, last = 0, len(windows) - 1
    while at < last:
        room = size - sum(n for _, _, n in windows[at])
        if room < SHORTEST_CUT:
            at += 1
            continue
        doc, start, n = windows[last].pop()
        windows[at].append((doc, start, min(room, n)))
        if n > room:
            windows[last].append((doc, start + room, n - room))
        if not windows[last]:
            last -= 1
    return windows[: last + 1]


def packed_windows(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Every piece of every document with the window (``sequence_id``) and ``offset`` it lies at.

    Texts are encoded with a tokenizer file and end with ``end_id``; a null
    text counts as empty and is that id alone. ``start`` is the piece's first
    id within its document, ``ids`` holds the piece. Rows without a ``doc_id``
    are left out; rows that repeat an id are documents of their own.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, first = worker_pieces(definition.value), TaskContext.get().partitionId() << 40
        doc_ids, lengths, parts = [], [], []
        for some, ids, count in encoded(batches, pieces):
            doc_ids += some
            lengths += (count + 1).tolist()
            parts.append(np.insert(ids, np.cumsum(count), end_id).astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32))
        if not doc_ids:
            return
        ids, begin = np.concatenate(parts), np.cumsum(lengths) - lengths
        windows = pack(lengths, size)
        for low in range(0, len(windows), 500):
            rows = []
            for number, window in enumerate(windows[low : low + 500], first + low):
                offset = 0
                for doc, start, n in window:
                    piece = ids[begin[doc] + start : begin[doc] + start + n].astype(np.int32)
                    rows.append((doc_ids[doc], start, n, lengths[doc], number, offset, piece))
                    offset += n
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in list(zip(*rows))[:-1]), pa.array([r[-1] for r in rows], pa.list_(pa.int32()))],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids array<int>"
    return documents(docs).mapInArrow(run, schema)


def packing_plan(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """:func:`packed_windows` with a checksum in place of each piece's ids."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(np.asarray(ids.values, np.uint32).tobytes()) for ids in batch["ids"]]
            yield pa.RecordBatch.from_pydict(
                {n: batch[n] for n in batch.schema.names if n != "ids"} | {"ids_crc32": pa.array(sums, pa.int64())}
            )

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long"
    return packed_windows(docs, tokenizer, size, end_id).mapInArrow(checksums, schema)


def packing_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack ``documents``, encoded with the word tokenizer in ``$TOKENIZER_DIR``, into windows of 4096 tokens."""
    return packing_plan(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
