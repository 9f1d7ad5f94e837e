"""Repeated windows: which stretches of a fixed number of tokens occur more than once in all documents.

Sorting every window of a large corpus would move the corpus many times over.
Equal windows look alike inside, so each window instead names an *anchor*: of
the marks in a fixed zone of the window, the one with the smallest fingerprint.
Equal windows name equal anchors at equal places, and neighbouring windows
mostly share theirs, so a document is cut into *blocks* of consecutive windows
with one anchor. An anchor is known by the tokens around it that all windows
naming it hold, so texts that share no more than a phrase never meet. The steps are

1. each task sends, per block, the fingerprints of its anchor and of all its
   tokens, after settling copies inside the task;
2. blocks are grouped by anchor. Of equal blocks all but the earliest are
   repeats. Only blocks whose anchor also occurs in a different block, which
   are the edges of repeated passages, need a closer look;
3. the tokens of those edges are fetched from the documents and their windows
   are sorted from the most significant digit on, dropping every window that
   is alone in its group, down to the window length. Groups that remain are
   exactly the repeated windows;
4. the repeated stretches meet the documents again.

No task holds more than a bucket of blocks, and a text with very many copies
sends one block per task and place. A common line with different text around it
gives very many different blocks with one anchor. Such a *crowded* anchor's
windows are dealt by the fingerprint of the whole window instead, each task
sending equal ones once, so that only equal windows meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimspark.llm.blocks import (
    SEND_BYTES,
    Spans,
    Texts,
    bucket_count,
    group_starts,
    joined,
    materialize,
    mix,
    packed,
    packed_schema,
    ranges,
    slices,
    take,
    unpacked,
)

NO_MARK = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)

BLOCKS = {"anchor": np.uint64, "content": np.uint64, "doc": np.int64, "start": np.int32, "count": np.int32, "at": np.int32, "fate": np.int8}
SPANS = {"span_doc": np.int64, "span_start": np.int32, "span_end": np.int32}

# What becomes of a block: it is compared with others of its anchor; it only tells them that the anchor is
# crowded; or its windows are dealt one by one.
COMPARE, NOTICE, SPREAD = range(3)
# Blocks of one anchor that a task sends to be compared, and edges of one anchor that are sorted together.
SENT_TOGETHER = 64
SORTED_TOGETHER = 4096


@dataclass(frozen=True)
class Tokens:
    """The tokens of some documents: values, the marks anchors are chosen from, and each document's bounds."""

    values: np.ndarray
    marks: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Window:
    """What counts as a repeat.

    ``length`` tokens are compared. Anchors are marks at ``zone_start`` up to
    ``zone_start + zone`` tokens into the window; every window must hold one,
    and whether a place there is marked must follow from the window alone.
    ``tokens`` turns texts into :class:`Tokens`, ``content`` into the array
    that edges are compared by, one item per token. With ``inside`` an earlier
    place in the same document counts too.
    """

    length: int
    zone_start: int
    zone: int
    tokens: Callable[[Texts], Tokens]
    content: Callable[[Texts], np.ndarray]
    inside: bool


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each position on."""
    if len(values) < width:
        return np.empty(0, values.dtype)
    reach, low = 1, values
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def blocks_of(ids: np.ndarray, tokens: Tokens, window: Window) -> dict[str, np.ndarray]:
    """The blocks of consecutive windows that share an anchor."""
    n, bounds = len(tokens.values), tokens.bounds
    keys = (tokens.marks & ~_LOW) | np.arange(len(tokens.marks), dtype=np.uint64)
    keys[tokens.marks == NO_MARK] = NO_MARK
    lowest = sliding_min(keys, window.zone)[window.zone_start :]
    sizes = np.maximum(np.diff(bounds) - window.length + 1, 0)
    starts = ranges(bounds[:-1], sizes)
    doc = np.repeat(np.arange(len(ids)), sizes)
    if not len(starts):
        return {name: np.empty(0, kind) for name, kind in BLOCKS.items()}
    anchor = (lowest[starts] & _LOW).astype(np.int64)
    first = np.flatnonzero(group_starts(anchor, doc))
    last = np.r_[first[1:], len(starts)] - 1
    anchor, begin, final, doc = anchor[first], starts[first], starts[last], doc[first]
    assert n == bounds[-1]
    spans = Spans(tokens.values)
    content = spans.of(begin, final + window.length)
    around = spans.of(anchor - window.zone_start, anchor + window.length - window.zone_start - window.zone + 1)
    place = (anchor - begin).astype(np.uint64) * np.uint64(1 << 20) + (final - begin).astype(np.uint64)
    return {
        "anchor": around,
        "content": mix(content ^ mix(place)),
        "doc": ids[doc],
        "start": (begin - bounds[doc]).astype(np.int32),
        "count": (final - begin + 1).astype(np.int32),
        "at": (anchor - begin).astype(np.int32),
        "fate": np.full(len(begin), COMPARE, np.int8),
    }


def settle(rows: dict[str, np.ndarray], keys: tuple[str, ...], inside: bool) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Rows sorted by ``keys``, then place, and which of them repeat an earlier row with equal keys.

    With ``inside`` an earlier place in the same document counts.
    """
    rows = take(rows, np.lexsort((rows["start"], rows["doc"], *(rows[k] for k in reversed(keys)))))
    new = group_starts(*(rows[k] for k in keys))
    if not len(new):
        return rows, new
    lead = np.flatnonzero(new)[np.cumsum(new) - 1]
    repeat = rows["doc"] > rows["doc"][lead]
    if inside:
        repeat |= rows["start"] > rows["start"][lead]
    return rows, repeat


def repeated_only(rows: dict[str, np.ndarray], key: str) -> dict[str, np.ndarray]:
    """The rows whose ``key`` occurs more than once."""
    order = np.argsort(rows[key])
    new = group_starts(rows[key][order])
    alone = new & np.r_[new[1:], True]
    return take(rows, order[~alone])


def crowded(anchor: np.ndarray, most: int) -> np.ndarray:
    """Which of some sorted anchors occur more than ``most`` times."""
    sizes = np.diff(np.r_[np.flatnonzero(group_starts(anchor)), len(anchor)])
    return np.repeat(sizes > most, sizes)


def with_fate(rows: dict[str, np.ndarray], fate: int) -> dict[str, np.ndarray]:
    return rows | {"fate": np.full(len(rows["doc"]), fate, np.int8)}


def merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> dict[str, np.ndarray]:
    """Overlapping or touching spans of a document joined into one, in order of place."""
    if len(doc):
        order = np.lexsort((start, doc))
        doc, start, end = doc[order], start[order].astype(np.int64), end[order].astype(np.int64)
        shift = np.cumsum(group_starts(doc)) * (int(end.max()) + 2)
        reach = np.maximum.accumulate(end + shift)
        lead = np.flatnonzero(np.r_[True, (start + shift)[1:] > reach[:-1]])
        close = np.r_[lead[1:], len(doc)] - 1
        doc, start, end = doc[lead], start[lead], (reach - shift)[close]
    return {"span_doc": doc, "span_start": start.astype(np.int32), "span_end": end.astype(np.int32)}


def covered(rows: dict[str, np.ndarray], window: Window) -> dict[str, np.ndarray]:
    """The spans that all windows of some blocks cover."""
    return merged(rows["doc"], rows["start"], rows["start"] + rows["count"] + (window.length - 1))


def send_blocks(window: Window, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of each text, dealt by anchor; blocks repeated within the task are settled on the way."""
    names = [*BLOCKS, *SPANS]

    def flush(parts: list[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        rows, repeat = settle(joined(parts, BLOCKS), ("anchor", "content"), window.inside)
        left = take(rows, ~repeat)
        many = crowded(left["anchor"], SENT_TOGETHER)
        notices = with_fate(take(left, many & group_starts(left["anchor"])), NOTICE)
        compared = joined([take(left, ~many), notices], BLOCKS)
        yield packed(compared["anchor"] % np.uint64(buckets), compared, names)
        if many.any():
            yield packed(left["doc"][many] % buckets, with_fate(take(left, many), SPREAD), names)
        if repeat.any():
            spans = covered(take(rows, repeat), window)
            yield packed(spans["span_doc"] % buckets, spans, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for texts in slices(batches):
            parts.append(blocks_of(texts.ids, window.tokens(texts), window))
            size += len(texts.data)
            if size >= SEND_BYTES:
                yield from flush(parts)
                parts, size = [], 0
        if parts:
            yield from flush(parts)

    return run


def compare_blocks(window: Window, buckets: int) -> Callable[[pa.Table], pa.Table]:
    """Of all blocks with the same anchors: the spans that repeat, and the edges to look at closely."""
    names = [*BLOCKS, *SPANS]

    def run(table: pa.Table) -> pa.Table:
        rows = unpacked(table, BLOCKS)
        spread = take(rows, rows["fate"] == SPREAD)
        rows = repeated_only(take(rows, rows["fate"] != SPREAD), "anchor")
        noticed = np.unique(rows["anchor"][rows["fate"] == NOTICE])
        rows, repeat = settle(rows, ("anchor", "content"), window.inside)
        spans = covered(take(rows, repeat), window)
        known = unpacked(table, SPANS)
        spans = {k: np.concatenate([known[k], spans[k]]) for k in SPANS}
        # Blocks that differ but share an anchor; a block that repeats as a whole is settled.
        rows = take(rows, ~repeat)
        first = group_starts(rows["anchor"])
        kinds = np.bincount(np.cumsum(first) - 1, group_starts(rows["anchor"], rows["content"])) if len(first) else first
        edges = take(rows, (kinds[np.cumsum(first) - 1] > 1) | np.isin(rows["anchor"], noticed)) if len(first) else rows
        many = crowded(edges["anchor"], SORTED_TOGETHER) | np.isin(edges["anchor"], noticed)
        # The block of a notice is among those to spread already.
        own = edges["fate"] != NOTICE
        edges = joined([spread, with_fate(take(edges, many & own), SPREAD), take(edges, ~many)], BLOCKS)
        return pa.Table.from_batches(
            [packed(spans["span_doc"] % buckets, spans, names), packed(edges["doc"] % buckets, edges, names)]
        )

    return run


def single_windows(rows: dict[str, np.ndarray], begin: np.ndarray, spans: Spans, length: int) -> dict[str, np.ndarray]:
    """Each window of some blocks as a block of its own, known by its place around the anchor and by all its tokens."""
    count = rows["count"].astype(np.int64)
    row, step = np.repeat(np.arange(len(count)), count), ranges(np.zeros_like(count), count)
    return {
        "anchor": mix(rows["anchor"][row] + (rows["at"][row] - step).astype(np.uint64)),
        "content": spans.of(begin[row] + step, begin[row] + step + length),
        "doc": rows["doc"][row],
        "start": (rows["start"][row] + step).astype(np.int32),
        "count": np.ones(len(row), np.int32),
        "at": np.zeros(len(row), np.int32),
        "fate": rows["fate"][row],
    }


def fetch_edges(window: Window, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The tokens under each edge, dealt by anchor again; of crowded anchors the windows, dealt by content."""
    names = [*BLOCKS, *SPANS]

    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        rows = unpacked(found, BLOCKS)
        docs = docs.filter(pa.compute.is_in(docs.column("doc_id"), pa.array(np.unique(rows["doc"]))))
        out, single = [], []
        for texts in slices(iter(docs.combine_chunks().to_batches())):
            content, known = window.content(texts), window.tokens(texts)
            bounds = known.bounds
            order = np.argsort(texts.ids)
            at = np.minimum(np.searchsorted(texts.ids[order], rows["doc"]), len(order) - 1)
            here = np.flatnonzero(texts.ids[order][at] == rows["doc"])
            mine, doc = take(rows, here), order[at[here]]
            size = mine["count"].astype(np.int64) + (window.length - 1)
            begin = bounds[doc] + mine["start"]
            fits = begin + size <= bounds[doc + 1]
            mine, size, begin = take(mine, fits), size[fits], begin[fits]
            spread = mine["fate"] == SPREAD
            if spread.any():
                single.append(single_windows(take(mine, spread), begin[spread], Spans(known.values), window.length))
                mine, size, begin = take(mine, ~spread), size[~spread], begin[~spread]
            bucket = (mine["anchor"] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            mine, bucket, size, begin = take(mine, order), bucket[order], size[order], begin[order]
            tokens = content[ranges(begin, size)]
            cells = packed(bucket, mine, names)
            ends = np.cumsum(size)[np.r_[np.flatnonzero(group_starts(bucket))[1:], len(bucket)] - 1] if len(bucket) else []
            starts = [0, *ends[:-1]] if len(bucket) else []
            cell = pa.array([tokens[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
            out.append(cells.append_column("tokens", cell))
        if single:
            rows, repeat = settle(joined(single, BLOCKS), ("anchor", "content"), window.inside)
            left, spans = take(rows, ~repeat), covered(take(rows, repeat), window)
            out.append(packed(left["content"] % np.uint64(buckets), left, [*names, "tokens"]))
            out.append(packed(spans["span_doc"] % buckets, spans, [*names, "tokens"]))
        schema = pa.schema([("bucket", pa.int64()), *((n, pa.binary()) for n in [*names, "tokens"])])
        return pa.Table.from_batches(out, schema)

    return run


def sort_windows(window: Window, kind: type, buckets: int) -> Callable[[pa.Table], pa.Table]:
    """Sort the windows of edges digit by digit; a window alone in its group leaves, those left at the end repeat.

    A digit is eight bytes of tokens. The last one may overlap the one before.
    Windows that were dealt by content are compared by it.
    """
    width = np.dtype(kind).itemsize
    depth = window.length * width
    digits = [*range(0, depth - 7, 8), *([depth - 8] if depth % 8 else [])]

    def run(table: pa.Table) -> pa.Table:
        rows = unpacked(table, BLOCKS)
        single, again = settle(take(rows, rows["fate"] == SPREAD), ("anchor", "content"), window.inside)
        known = [unpacked(table, SPANS), covered(take(single, again), window)]
        rows = take(rows, rows["fate"] != SPREAD)
        data = np.frombuffer(b"".join(x for x in table.column("tokens").to_pylist() if x), np.uint8)
        count = rows["count"].astype(np.int64)
        size = count + (window.length - 1)
        step = ranges(np.zeros(len(count), np.int64), count)
        byte = ranges(np.cumsum(size) - size, count) * width
        edge = np.repeat(np.arange(len(count)), count)
        value = np.ndarray((max(len(data) - 7, 0),), np.uint64, data.tobytes(), 0, (1,))
        windows = {
            "group": mix(rows["anchor"][edge] + (rows["at"][edge] - step).astype(np.uint64)),
            "doc": rows["doc"][edge],
            "start": (rows["start"][edge] + step).astype(np.int32),
            "byte": byte,
        }
        windows = repeated_only(windows, "group")
        windows["group"] = np.cumsum(group_starts(windows["group"]))
        for digit in digits:
            if not len(windows["group"]):
                break
            now = value[windows["byte"] + digit]
            order = np.lexsort((now, windows["group"]))
            windows, now = take(windows, order), now[order]
            new = group_starts(windows["group"], now)
            windows["group"] = np.cumsum(new)
            windows = take(windows, ~(new & np.r_[new[1:], True]))
        windows, repeat = settle(windows, ("group",), window.inside)
        doc, start = windows["doc"][repeat], windows["start"][repeat]
        spans = joined([*known, merged(doc, start, start + window.length)], SPANS)
        return pa.Table.from_batches([packed(spans["span_doc"] % buckets, spans, list(SPANS))])

    return run


def remove_repeats(docs: DataFrame, window: Window, kind: type, report: Callable, schema: str, name: str) -> DataFrame:
    """Find every repeated window of ``docs`` and hand each document with its repeated spans to ``report``.

    ``report(text, spans)`` gets one document's bytes and its maximal repeated
    spans, as a list of (start, end) in tokens, and returns the values of the
    ``schema`` columns after ``doc_id``. ``kind`` is the type of one item of
    ``window.content``.
    """
    buckets = bucket_count(docs)
    names = [*BLOCKS, *SPANS]
    dealt = docs.mapInArrow(send_blocks(window, buckets), packed_schema(names))
    found = materialize(dealt.groupBy("bucket").applyInArrow(compare_blocks(window, buckets), packed_schema(names)), name)
    by_doc = docs.withColumn("bucket", F.pmod("doc_id", F.lit(buckets)))
    edges = found.where(F.col("anchor").isNotNull()).select("bucket", *BLOCKS)
    tokens = (
        by_doc.groupBy("bucket")
        .cogroup(edges.groupBy("bucket"))
        .applyInArrow(fetch_edges(window, buckets), packed_schema([*names, "tokens"]))
    )
    close = tokens.groupBy("bucket").applyInArrow(sort_windows(window, kind, buckets), packed_schema(list(SPANS)))
    spans = found.where(F.col("span_doc").isNotNull()).select("bucket", *SPANS).unionByName(close)
    result = StructType.fromDDL(f"doc_id long, {schema}")
    arrow = to_arrow_schema(result)

    def finish(texts: pa.Table, spans: pa.Table) -> pa.Table:
        found = unpacked(spans, SPANS)
        found = merged(found["span_doc"], found["span_start"], found["span_end"])
        place = list(zip(found["span_start"].tolist(), found["span_end"].tolist()))
        rows = []
        for part in slices(iter(texts.combine_chunks().to_batches())):
            low, high = (np.searchsorted(found["span_doc"], part.ids, side) for side in ("left", "right"))
            rows += [(int(d), *report(part.text(i), place[low[i] : high[i]])) for i, d in enumerate(part.ids)]
        columns = zip(*rows) if rows else [[] for _ in arrow]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return by_doc.groupBy("bucket").cogroup(spans.groupBy("bucket")).applyInArrow(finish, result)
