"""Text as numpy arrays inside Spark tasks, and columns of numbers packed into block rows.

Spark partitions and shuffles the work; inside a task the texts of an Arrow
batch are handled as one byte array. Numbers that travel between stages
(fingerprints, positions) are packed into one binary cell per column, task and
bucket, so a shuffle moves a few thousand rows of some kilobytes instead of
hundreds of millions of tiny ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimspark.operators.storage import shared_dir

# Bytes of text handled at once inside a task, so that its arrays stay in the processor's cache;
# a longer document is a slice of its own.
SLICE_BYTES = 32 << 10
# Bytes of text whose numbers are sent together.
SEND_BYTES = 24 << 20

# Values of a span whose fingerprint is one sum.
STRETCH = 64

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}
# One random odd number per byte value; fixed seed, so every task hashes alike.
_BYTE_VALUE = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# The white space between words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def documents(df: DataFrame) -> DataFrame:
    """The ``doc_id`` and ``text`` of a documents table; rows without a ``doc_id`` are left out."""
    return df.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        F.col("doc_id").isNotNull()
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return documents(spark.read.parquet(f"{folder}/documents.parquet"))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and continue from that table."""
    path = f"{shared_dir(df.sparkSession)}/stages/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_count(df: DataFrame, per_partition: int = 4) -> int:
    """How many buckets to deal a table's numbers into: grows with the partitions of its scan.

    The count is odd, so that evenly spaced ids spread over all buckets.
    """
    return max(8, per_partition * df.rdd.getNumPartitions()) | 1


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``n``."""
    held = _POWERS.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, 1 << 16), base, np.uint64)
        held[0] = 1
        held = _POWERS[base] = np.multiply.accumulate(held)
    return held[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """Fingerprints of any span of a sequence of 64-bit values, from one running sum."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.sums[1:])
        self.inverse = powers(_INVERSE, len(values) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The fingerprint of each span.

        Long spans are taken in stretches, each mixed into the result before the
        next: plain sums of powers are equal for some long sequences of two values.
        """
        found = self._sum(start, np.minimum(end, start + STRETCH))
        rest = np.flatnonzero(end - start > STRETCH)
        at = start[rest] + STRETCH
        while len(rest):
            upto = np.minimum(end[rest], at + STRETCH)
            found[rest] = mix(found[rest] * np.uint64(_BASE) + self._sum(at, upto))
            more = upto < end[rest]
            rest, at = rest[more], upto[more]
        return found

    def _sum(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def every(self, length: int) -> np.ndarray:
        """The fingerprint of the ``length`` values from each position on."""
        if len(self.sums) <= length:
            return np.empty(0, np.uint64)
        sums = self.sums[length:] - self.sums[:-length]
        return mix(sums * self.inverse[: len(sums)])


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUE[data]


class Texts:
    """The texts of some documents as one byte array: document ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, ids: np.ndarray, data: np.ndarray, bounds: np.ndarray):
        self.ids, self.data, self.bounds = ids, data, bounds

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Texts]:
    """Arrow batches of ``doc_id`` and ``text``, cut between documents into slices of bounded size."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
        data, bounds = string_bytes(batch.column("text"))
        at = 0
        while at < len(ids):
            upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
            yield Texts(ids[at:upto], data[bounds[at] : bounds[upto]], bounds[at : upto + 1] - bounds[at])
            at = upto


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the bounds of each document's words."""
    data, bounds = texts.data, texts.bounds
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    last[cuts] = inside[cuts]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of every range, one after the other."""
    lengths = np.asarray(lengths, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum()), dtype=np.int64) + np.repeat(np.asarray(starts, np.int64) - before, lengths)


def packed(bucket: np.ndarray, columns: dict[str, np.ndarray | list[bytes]], names: list[str]) -> pa.RecordBatch:
    """One row per distinct ``bucket``, each column's numbers, or its bytes, in one cell.

    The rows of a bucket keep their order. ``names`` are the columns of the
    result; those not given are null.
    """
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(group_starts(bucket))
    ends = np.r_[cuts[1:], len(bucket)]
    cells = [pa.array(bucket[cuts].astype(np.int64))]
    for name in names:
        if isinstance(columns.get(name), list):
            parts = [columns[name][i] for i in order.tolist()]
            cells.append(pa.array([b"".join(parts[a:b]) for a, b in zip(cuts, ends)], pa.binary()))
        elif name in columns:
            values = np.ascontiguousarray(columns[name][order])
            cells.append(pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()))
        else:
            cells.append(pa.nulls(len(cuts), pa.binary()))
    return pa.RecordBatch.from_arrays(cells, names=["bucket", *names])


def packed_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField("bucket", T.LongType()), *(T.StructField(n, T.BinaryType()) for n in names)])


def unpacked(table: pa.Table, types: dict[str, type]) -> dict[str, np.ndarray]:
    """The numbers of packed rows, one array per column."""
    return {
        name: np.frombuffer(b"".join(x for x in table.column(name).to_pylist() if x), kind) for name, kind in types.items()
    }


def joined(parts: list[dict[str, np.ndarray]], types: dict[str, type]) -> dict[str, np.ndarray]:
    """Several sets of columns, one after the other."""
    return {k: np.concatenate([p[k] for p in parts]) if parts else np.empty(0, kind) for k, kind in types.items()}


def take(rows: dict[str, np.ndarray], index: np.ndarray) -> dict[str, np.ndarray]:
    return {k: v[index] for k, v in rows.items()}


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Whether each row of sorted keys begins a new group."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = False
        for key in keys:
            new[1:] |= key[1:] != key[:-1]
    return new
