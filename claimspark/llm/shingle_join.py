"""Near copies: documents whose sets of five-word shingles overlap by at least four fifths.

Documents that similar share one of their rarest shingles: of a set of ``n``
at most a fifth can be missing from the other, so one of any fifth plus one is
shared. Each document is listed under those shingles only, and lists are cut
where sizes differ too much. All documents of a list meet at its smallest id.
Most meet in vain, for a passage they share, so each first brings a bitmap of
about a bit a shingle. The bits in which two bitmaps differ are at most as many
as the shingles that only one of the sets has, which tells most pairs apart and
loses none. Whoever may still have a partner brings its whole set, which is
searched for partners with the required overlap: short lists of an inverted
index are merged, and the documents found there are looked up in the long ones
(DivideSkip).

Results are exact. The counts that decide which shingles are rare only affect
how many documents meet in vain. A meeting too large for one task is dealt over
several, and whoever finds no link to the shared centre then asks all of them.
Within a meeting a document is only asked about while it may still join two
groups, so thousands of near copies are not compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.blocks import (
    LOWER,
    SEND_BYTES,
    Spans,
    Texts,
    bucket_count,
    byte_values,
    documents,
    group_starts,
    joined,
    materialize,
    packed,
    packed_schema,
    read_documents,
    slices,
    take,
    unpacked,
    words,
)
from claimspark.operators.components import smallest_reachable

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# At most this many frequent shingles are told to every task: those with more than their share of all occurrences.
FREQUENT_MOST = 1 << 22
FREQUENT_LEAST = 16
# Shingles that one meeting may hold in a task.
MEETING_SHINGLES = 2 << 20

COUNTS = {"shingle": np.uint64, "count": np.int64}
LISTED = {"token": np.uint64, "doc": np.int64, "size": np.int32}
SIZES = {"own_doc": np.int64, "own_size": np.int32, "own_twin": np.int64}
MEETS = {"meet_doc": np.int64, "meet_at": np.int64, "meet_size": np.int32}
BITS = "own_bits"


def needed(size: np.ndarray | int) -> np.ndarray | int:
    """The overlap that a set of ``size`` needs with any similar set: four fifths of it, rounded up."""
    return (SIMILAR_PERCENT * size + 99) // 100


def shingle_sets(texts: Texts) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's id and the sorted fingerprints of its distinct shingles.

    A document of fewer words than a shingle has one, all its words; one
    without words has none.
    """
    low = Texts(texts.ids, LOWER[texts.data], texts.bounds)
    starts, ends, bounds = words(low)
    spans = Spans(Spans(byte_values(low.data)).of(starts, ends))
    every = spans.every(SHINGLE_WORDS)
    for i, doc in enumerate(texts.ids.tolist()):
        a, b = bounds[i], bounds[i + 1]
        found = every[a : b - SHINGLE_WORDS + 1] if b - a >= SHINGLE_WORDS else spans.of(np.array([a]), np.array([b]))[: b - a]
        found = np.sort(found)
        yield doc, found[group_starts(found)]


def bitmap_bytes(size: int) -> int:
    """The length of the bitmap of a set: a bit a shingle or up to twice that, and a power of two."""
    return (1 << max(6, (size - 1).bit_length())) // 8 if size else 0


def bitmap(found: np.ndarray) -> bytes:
    """Whether an odd number of a set's shingles fall on each bit.

    Where two sets' bits differ, one has a shingle that the other lacks. The
    two halves of a bitmap make the half as long one, by exclusive or.
    """
    bits = 8 * bitmap_bytes(len(found))
    return np.packbits(np.bincount((found & np.uint64(max(bits, 1) - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def may_be_similar(sizes: np.ndarray, bitmaps: list[bytes]) -> np.ndarray:
    """Whether each set may be similar to another one, by their bitmaps. A set without a bitmap may be."""
    kept = np.array([not b for b in bitmaps], bool)
    if kept.any():
        return np.ones(len(sizes), bool)
    lengths = np.array([len(b) for b in bitmaps])
    for length in np.unique(lengths).tolist():
        # Similar sets have bitmaps of one length, or one twice as long as the other.
        same, double = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        rows = [np.frombuffer(b"".join([bitmaps[i] for i in some.tolist()]), np.uint64) for some in (same, double)]
        halves = rows[1].reshape(len(double), 2, length // 8)
        index, bits = np.r_[same, double], np.concatenate([rows[0].reshape(len(same), length // 8), halves[:, 0] ^ halves[:, 1]])
        for i, at in enumerate(same.tolist()):
            differ = np.bitwise_count(bits[i + 1 :] ^ bits[i]).sum(1, dtype=np.int64)
            # Of sets with four fifths of all in common, at most a ninth of the sum of their sizes is not shared.
            near = index[i + 1 :][9 * differ <= sizes[at] + sizes[index[i + 1 :]]]
            kept[near] = True
            kept[at] |= len(near) > 0
    return kept


def _signature(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def count_frequent(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shingles that several documents of a task hold; the number of all goes along."""

    def flush(sets: dict[bytes, np.ndarray]) -> pa.RecordBatch:
        rows = np.sort(np.concatenate([*sets.values(), np.empty(0, np.uint64)]))
        lead = np.flatnonzero(group_starts(rows))
        count = np.diff(np.r_[lead, len(rows)])
        often = count > 1
        found = {"shingle": rows[lead][often], "count": count[often].astype(np.int64)}
        out = packed(found["shingle"] % np.uint64(buckets), found, list(COUNTS))
        total = pa.array([len(rows) if i == 0 else 0 for i in range(len(out))], pa.int64())
        return out.append_column("total", total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = {}, 0
        for texts in slices(batches):
            sets |= {_signature(found): found for _, found in shingle_sets(texts)}
            size += len(texts.data)
            if size >= SEND_BYTES:
                yield flush(sets)
                sets, size = {}, 0
        yield flush(sets)

    return run


def add_counts(table: pa.Table) -> pa.Table:
    """Counts of one bucket added up, without those that stay rare."""
    rows = unpacked(table, COUNTS)
    rows = take(rows, np.argsort(rows["shingle"]))
    lead = np.flatnonzero(group_starts(rows["shingle"]))
    total = np.add.reduceat(rows["count"], lead) if len(lead) else rows["count"]
    often = total >= FREQUENT_LEAST
    found = {"shingle": rows["shingle"][lead][often], "count": total[often]}
    out = packed(found["shingle"] & np.uint64(0), found, list(COUNTS))
    if not len(out):
        out = pa.RecordBatch.from_pydict({"bucket": [0], "shingle": [b""], "count": [b""]}, out.schema)
    return pa.Table.from_batches([out.append_column("total", pa.array([pa.compute.sum(table["total"]).as_py()], pa.int64()))])


def frequent_shingles(docs: DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all documents, sorted, and the class of each: a higher one is more frequent.

    A shingle counts as frequent from a share of all occurrences on that no
    more than ``FREQUENT_MOST`` can reach, so the list stays bounded. Shingles
    that no task saw twice may be missed, which costs time, not results.
    """
    schema = packed_schema(list(COUNTS)).add("total", "long")
    counts = materialize(
        docs.mapInArrow(count_frequent(buckets), schema).groupBy("bucket").applyInArrow(add_counts, schema), "shingle-counts"
    )
    least = max(FREQUENT_LEAST, (counts.agg(F.sum("total")).first()[0] or 0) // FREQUENT_MOST)

    def above(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unpacked(pa.Table.from_batches([batch]), COUNTS)
            rows = take(rows, rows["count"] >= least)
            yield packed(rows["shingle"] & np.uint64(0), rows, list(COUNTS))

    found = counts.mapInArrow(above, packed_schema(list(COUNTS))).collect()
    rows = joined(
        [{k: np.frombuffer(r[k], kind) for k, kind in COUNTS.items()} for r in found], COUNTS
    )
    rows = take(rows, np.argsort(rows["shingle"]))
    return rows["shingle"], np.minimum(np.log2(np.maximum(rows["count"], 2)), 63).astype(np.uint64)


def list_rarest(frequent, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document under its rarest shingles. Of documents with one set in a task only the smallest id is listed."""
    names = [*LISTED, *SIZES, BITS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, kind = frequent.value

        def tokens(found: np.ndarray) -> np.ndarray:
            rank = np.zeros(len(found), np.uint64)
            if len(often):
                at = np.minimum(np.searchsorted(often, found), len(often) - 1)
                rank = np.where(often[at] == found, kind[at], np.uint64(0))
            order = np.sort((rank << np.uint64(58)) | (found >> np.uint64(6)))
            return order[: len(found) - needed(len(found)) + 1]

        def flush(sets: dict[bytes, list], own: list[tuple]) -> Iterator[pa.RecordBatch]:
            doc = np.array([d for d, _, _ in own], np.int64)
            sizes = np.array([n for _, n, _ in own], np.int32)
            twin = np.array([sets[s][0] if n else d for d, n, s in own], np.int64)
            bits = [sets[s][3] for _, _, s in own]
            yield packed(doc % buckets, {"own_doc": doc, "own_size": sizes, "own_twin": twin, BITS: bits}, names)
            parts = [(d, n, t) for d, n, t, _ in sets.values() if n]
            if parts:
                count = [len(t) for _, _, t in parts]
                rows = {
                    "token": np.concatenate([t for _, _, t in parts]),
                    "doc": np.repeat(np.array([d for d, _, _ in parts], np.int64), count),
                    "size": np.repeat(np.array([n for _, n, _ in parts], np.int32), count),
                }
                yield packed(rows["token"] % np.uint64(buckets), rows, names)

        sets, own, size = {}, [], 0
        for texts in slices(batches):
            for doc, found in shingle_sets(texts):
                key = _signature(found)
                if key not in sets:
                    sets[key] = [doc, len(found), tokens(found) if len(found) else found, bitmap(found)]
                sets[key][0] = min(doc, sets[key][0])
                own.append((doc, len(found), key))
            size += len(texts.data)
            if size >= SEND_BYTES:
                yield from flush(sets, own)
                sets, own, size = {}, [], 0
        if own:
            yield from flush(sets, own)

    return run


def distinct_rows(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    keys = list(rows.values())
    rows = take(rows, np.lexsort(keys[::-1]))
    return take(rows, group_starts(*rows.values()))


def plan_meetings(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """For each list of documents of comparable size: all meet at its smallest id."""
    names = [*MEETS, *SIZES, BITS]

    def run(table: pa.Table) -> pa.Table:
        rows = unpacked(table, LISTED)
        rows = take(rows, np.argsort(rows["token"]))
        new = group_starts(rows["token"])
        rows = take(rows, ~(new & np.r_[new[1:], True]) if len(new) else new)
        rows = take(rows, np.lexsort((rows["size"], rows["token"])))
        new, size = group_starts(rows["token"]), rows["size"].astype(np.int64)
        new[1:] |= 100 * size[:-1] < SIMILAR_PERCENT * size[1:]
        alone = new & np.r_[new[1:], True] if len(new) else new
        rows, new = take(rows, ~alone), new[~alone]
        lead = np.flatnonzero(new)
        at = np.minimum.reduceat(rows["doc"], lead)[np.cumsum(new) - 1] if len(lead) else rows["doc"]
        meets = distinct_rows({"meet_doc": rows["doc"], "meet_at": at, "meet_size": rows["size"]})
        own = unpacked(table, SIZES)
        bits = _cut_bitmaps(table, own["own_size"])
        return pa.Table.from_batches(
            [packed(own["own_doc"] % buckets, own | {BITS: bits}, names), packed(meets["meet_doc"] % buckets, meets, names)]
        )

    return run


def _cut_bitmaps(table: pa.Table, sizes: np.ndarray) -> list[bytes]:
    """The bitmaps of sets of these ``sizes``, from the cells that hold them one after the other."""
    data = memoryview(b"".join(x for x in table[BITS].to_pylist() if x))
    lengths = {size: bitmap_bytes(size) for size in np.unique(sizes).tolist()}
    ends = np.cumsum([lengths[size] for size in sizes.tolist()], dtype=np.int64).tolist()
    return [bytes(data[low:high]) for low, high in zip([0, *ends], ends)]


def attend(table: pa.Table) -> pa.Table:
    """Each document of a bucket with its bitmap, once for every meeting. An id with several texts has none."""
    meets, own = distinct_rows(unpacked(table, MEETS)), unpacked(table, SIZES)
    held: dict[int, bytes] = {}
    for doc, bits in zip(own["own_doc"].tolist(), _cut_bitmaps(table, own["own_size"])):
        held[doc] = bits if held.get(doc, bits) == bits else b""
    docs = meets["meet_doc"]
    bits = pa.array([held[doc] for doc in docs.tolist()], pa.binary())
    return pa.table({"doc": docs, "at": meets["meet_at"], "size": meets["meet_size"], "bits": bits})


def screen_meetings(table: pa.Table) -> pa.Table:
    """Who may have a partner in the meetings of one task. The smallest id of each meeting ``asks``."""
    at, doc, size = (table[c].to_numpy() for c in ("at", "doc", "size"))
    bits, order = table["bits"].to_pylist(), np.lexsort((doc, at))
    kept, asks = [], []
    for rows in np.split(order, np.flatnonzero(group_starts(at[order]))[1:]):
        rows = rows[may_be_similar(size[rows].astype(np.int64), [bits[i] for i in rows.tolist()])]
        kept.append(rows)
        asks += [doc[i] == doc[rows[0]] for i in rows.tolist()]
    index = np.concatenate([np.empty(0, np.int64), *kept])
    return pa.table({"at": at[index], "doc": doc[index], "part": np.zeros(len(index), np.int32), "asks": pa.array(asks, pa.bool_())})


def fetch_sets(docs: pa.Table, meets: pa.Table) -> pa.Table:
    """Each document's whole set, once for every meeting it attends."""
    doc, order = meets["doc"].to_numpy(), np.argsort(meets["doc"].to_numpy(), kind="stable")
    docs = docs.filter(pa.compute.is_in(docs.column("doc_id"), pa.array(np.unique(doc))))
    index, sets = [], []
    for texts in slices(iter(docs.combine_chunks().to_batches())):
        for i, found in shingle_sets(texts):
            low, high = np.searchsorted(doc, i, "left", order), np.searchsorted(doc, i, "right", order)
            index += order[low:high].tolist()
            sets += [found.tobytes()] * int(high - low)
    rows = meets.select(["task", "at", "part", "doc", "asks"]).take(pa.array(index, pa.int64()))
    return rows.append_column("shingles", pa.array(sets, pa.binary()))


class Groups:
    """Disjoint groups that can be joined."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def of(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.of(i), self.of(j)
        self.up[max(i, j)] = min(i, j)
        return i != j


class Index:
    """An inverted index over some sets of fingerprints."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.sizes = sets, np.array([len(s) for s in sets])
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(flat, kind="stable")
        self.owner, flat = owner[order], flat[order]
        lead = np.flatnonzero(group_starts(flat))
        self.keys, self.bounds = flat[lead], np.r_[lead, len(flat)]

    def similar(self, query: np.ndarray) -> np.ndarray:
        """The sets similar to ``query``: short lists are merged, long ones only looked up for what was found."""
        at = np.searchsorted(self.keys, query)
        at = at[self.keys[np.minimum(at, len(self.keys) - 1)] == query]
        least = needed(len(query))
        if len(at) < least:
            return np.empty(0, np.int64)
        length = self.bounds[at + 1] - self.bounds[at]
        short = at[np.argsort(length, kind="stable")[: len(at) - least + 1]]
        found = np.unique(np.concatenate([self.owner[self.bounds[i] : self.bounds[i + 1]] for i in short]))
        found = found[(self.sizes[found] >= least) & (needed(self.sizes[found]) <= len(query))]
        overlap = np.array([_overlap(query, self.sets[i]) for i in found], np.int64)
        return found[100 * overlap >= SIMILAR_PERCENT * (len(query) + self.sizes[found] - overlap)]


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())


def meet(doc: np.ndarray, asks: np.ndarray, sets: list[np.ndarray]) -> tuple[list[tuple[int, int]], list[int]]:
    """The links that join a meeting's documents into groups, and who has no link to the first asking one.

    Documents that ``ask`` go first. If only one does, whoever it doesn't
    reach asks next.
    """
    groups, links, index = Groups(len(doc)), [], Index(sets)

    def ask(i: int) -> None:
        for j in index.similar(sets[i]).tolist():
            if groups.join(i, j):
                links.append((int(doc[i]), int(doc[j])))

    first = np.flatnonzero(asks).tolist()
    for i in first:
        ask(i)
    if len(first) != 1:
        return links, []
    for i in range(len(doc)):
        if groups.of(i) != groups.of(first[0]):
            ask(i)
    return links, [int(doc[i]) for i in range(len(doc)) if groups.of(i) != groups.of(first[0])]


def hold_meetings(table: pa.Table) -> pa.Table:
    """Links found in the meetings of one task: ``a`` and ``b``, or who is ``left`` without a link to the centre ``at``."""
    at, part, doc, asks = (table[c].to_numpy() for c in ("at", "part", "doc", "asks"))
    sets = table["shingles"]
    order = np.lexsort((doc, part, at))
    cuts = np.flatnonzero(group_starts(at[order], part[order]))
    out = []
    for rows in np.split(order, cuts[1:]):
        found = [np.frombuffer(sets[i].as_py(), np.uint64) for i in rows.tolist()]
        links, left = meet(doc[rows], asks[rows], found)
        out += [(a, b, None, None) for a, b in links] + [(None, None, int(at[rows[0]]), d) for d in left]
    columns = zip(*out) if out else [[]] * 4
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("a", "b", "at", "left"), columns)})


def near_copies(docs: DataFrame) -> DataFrame:
    """Each document's ``n_shingles`` and ``component_id``, the smallest id it reaches by links of similar documents.

    A-Z are lower-cased and words separated by ASCII white space. Two
    documents link when ``100 * shared >= 80 * all`` of their distinct
    shingles. Documents without words (null text too) link with nothing. Rows
    without a ``doc_id`` are left out; rows that repeat an id belong together.
    """
    docs = documents(docs)
    buckets = bucket_count(docs)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, buckets))
    lists = docs.mapInArrow(list_rarest(frequent, buckets), packed_schema([*LISTED, *SIZES, BITS]))
    found = materialize(
        lists.groupBy("bucket").applyInArrow(plan_meetings(buckets), packed_schema([*MEETS, *SIZES, BITS])), "shingle-lists"
    )
    meets = materialize(found.groupBy("bucket").applyInArrow(attend, "doc long, at long, size int, bits binary"), "shingle-meetings")
    sizes = meets.groupBy("at").agg(F.sum("size").alias("all"))
    # Meetings that are dealt over several tasks.
    parts = materialize(
        sizes.select("at", F.ceil(F.col("all") / MEETING_SHINGLES).cast("int").alias("parts")).where("parts > 1"), "shingle-parts"
    )
    home = F.when(F.col("doc") == F.col("at"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int"))
    )
    dealt = meets.join(parts, "at").select("at", "doc", F.explode(home).alias("part"), (F.col("doc") == F.col("at")).alias("asks"))
    whole = meets.join(parts, "at", "left_anti").groupBy(F.pmod(F.xxhash64("at"), F.lit(buckets)))
    places = materialize(
        whole.applyInArrow(screen_meetings, "at long, doc long, part int, asks boolean").unionByName(dealt), "shingle-places"
    )

    def held(places: DataFrame, name: str) -> DataFrame:
        places = places.withColumn("task", F.pmod(F.xxhash64("at", "part"), F.lit(buckets)))
        places = places.withColumn("bucket", F.pmod("doc", F.lit(buckets)))
        sets = (
            docs.withColumn("bucket", F.pmod("doc_id", F.lit(buckets))).groupBy("bucket").cogroup(places.groupBy("bucket"))
            .applyInArrow(fetch_sets, "task long, at long, part int, doc long, asks boolean, shingles binary")
        )
        return materialize(sets.groupBy("task").applyInArrow(hold_meetings, "a long, b long, at long, left long"), name)

    links = held(places, "shingle-links")
    # In a meeting dealt over several tasks, whoever the centre doesn't reach asks every part.
    left = links.where(F.col("left").isNotNull()).select("at", F.col("left").alias("doc")).join(parts, "at")
    if not left.isEmpty():
        asking = left.select("at", "doc", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("asks"))
        others = places.join(left.select("at").distinct(), "at", "left_semi").withColumn("asks", F.lit(False))
        both = asking.unionByName(others).groupBy("at", "doc", "part").agg(F.max("asks").alias("asks"))
        links = links.unionByName(held(both, "shingle-links-between"))
    component = smallest_reachable(links.where(F.col("a").isNotNull()).select("a", "b"))
    own = (
        found.where(F.col("own_doc").isNotNull()).select("bucket", *SIZES)
        .mapInArrow(_plain_sizes, "doc_id long, n_shingles long, twin long")
    )
    return own.join(component.withColumnRenamed("node", "twin"), "twin", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "twin").alias("component_id")
    )


def _plain_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = unpacked(pa.Table.from_batches([batch]), SIZES)
        yield pa.RecordBatch.from_pydict(
            {"doc_id": rows["own_doc"], "n_shingles": rows["own_size"].astype(np.int64), "twin": rows["own_twin"]}
        )


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies in ``documents``."""
    return near_copies(read_documents(spark, folder))
