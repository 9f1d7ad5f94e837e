"""Nearest neighbours by cosine, through one directed graph per shard of vectors.

Vectors are dealt over shards at random. In each, a graph links every vector to
a few others: greedy searches through the graph so far propose neighbours, and
a proposed one is dropped if a kept one is clearly nearer to it than the vector
itself is. What stays points in many directions, so a search that always moves
on from the nearest vectors it knows (a beam) finds its way in few steps. A
query searches every shard and keeps the best of all.

Searches run for many vectors at once as array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.llm.blocks import group_starts, materialize

SHARD_VECTORS = 8192
QUERY_BLOCK = 16384
DEGREE = 24
BEAM = 48
RELAXED = 1.2  # how much nearer a kept neighbour must be for another to be dropped
BATCH = 512


def _distances(vectors: np.ndarray, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """One less cosine, between each point and the vectors listed for it."""
    return 1 - np.einsum("bd,bnd->bn", points, vectors[ids])


def beam_search(vectors: np.ndarray, links: np.ndarray, points: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors found for each point, nearest first, and their distances.

    ``vectors`` and ``points`` have length one. Places without a vector hold -1.
    No row of ``links`` may name a vector twice.
    """
    rows = np.arange(len(points))
    ids = np.full((len(points), beam), -1)
    far = np.full((len(points), beam), np.inf, np.float32)
    start = entry[:beam]
    ids[:, : len(start)] = start
    far[:, : len(start)] = _distances(vectors, points, ids[:, : len(start)])
    done = ids < 0
    active = rows
    while len(active):
        at = np.where(done[active], np.inf, far[active]).argmin(1)
        done[active, at] = True
        found = links[ids[active, at]]
        new = (found >= 0) & ~(found[:, :, None] == ids[active][:, None, :]).any(2)
        distance = np.where(new, _distances(vectors, points[active], found), np.inf).astype(np.float32)
        all_far = np.concatenate([far[active], distance], 1)
        order = np.argsort(all_far, 1, kind="stable")[:, :beam]
        ids[active] = np.take_along_axis(np.concatenate([ids[active], np.where(new, found, -1)], 1), order, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~new], 1), order, 1)
        far[active] = np.take_along_axis(all_far, order, 1)
        active = active[~done[active].all(1)]
    order = np.argsort(far, 1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)


def _without_repeats(ids: np.ndarray) -> np.ndarray:
    """Each row's ids once, the largest first, then -1."""
    ids = -np.sort(-ids, 1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    return -np.sort(-ids, 1)


def prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each point (by number) from its candidates, -1 where there are none."""
    candidates = np.sort(candidates, 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    free = (candidates >= 0) & (candidates != points[:, None])
    near = np.where(free, _distances(vectors, vectors[points], candidates), np.inf)
    between = 1 - np.einsum("bnd,bmd->bnm", vectors[candidates], vectors[candidates])
    kept, rows = np.full((len(points), degree), -1), np.arange(len(points))
    for i in range(degree):
        at = near.argmin(1)
        ok = np.isfinite(near[rows, at])
        if not ok.any():
            break
        kept[ok, i] = candidates[rows, at][ok]
        near[RELAXED * between[rows, at] <= near] = np.inf
        near[rows, at] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours of each vector, and the vectors where searches start."""
    n, rng = len(vectors), np.random.default_rng(seed)
    entry = np.unique(np.r_[(vectors @ vectors.mean(0)).argmax(), rng.integers(0, n, 7)])
    links = np.full((n, 2 * degree), -1)
    links[:, : degree // 2] = _without_repeats(rng.integers(0, n, (n, degree // 2)))
    for points in np.array_split(rng.permutation(n), -(-n // BATCH)):
        found, _ = beam_search(vectors, links, vectors[points], entry, beam)
        kept = prune(vectors, points, np.concatenate([found, links[points]], 1), degree)
        links[points] = -1
        links[points, :degree] = kept
        # Each neighbour also points back; those with too many are pruned again.
        source, target = np.repeat(points, degree), kept.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        lead = np.flatnonzero(group_starts(target))
        place = np.arange(len(target)) - np.repeat(lead, np.diff(np.r_[lead, len(target)]))
        owners = target[lead]
        back = np.full((len(owners), min(int(place.max(initial=0)) + 1, 4 * degree)), -1)
        fits = place < back.shape[1]
        back[np.searchsorted(owners, target[fits]), place[fits]] = source[fits]
        both = _without_repeats(np.concatenate([links[owners], back], 1))
        room = (both >= 0).sum(1) <= links.shape[1]
        width = min(links.shape[1], both.shape[1])
        links[owners[room]] = -1
        links[owners[room], :width] = both[room, :width]
        if not room.all():
            links[owners[~room]] = -1
            links[owners[~room], :degree] = prune(vectors, owners[~room], both[~room], degree)
    return links, entry


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), np.float64).reshape(-1, size)


def _directions(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return (scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))).astype(np.float32)


def _one_per_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id once, in order, with the smallest of its vectors."""
    order = np.lexsort((*vectors.T[::-1], ids))
    order = order[group_starts(ids[order])]
    return ids[order], vectors[order]


def index_shard(copies: int):
    """Build one shard's graph. Equal vectors share a place, which remembers their ``copies`` smallest ids."""

    def run(table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        ids, vectors = _one_per_id(table["vec_id"].to_numpy(), _matrix(table["vector"], size))
        kinds, place = np.unique(vectors, axis=0, return_inverse=True)
        order = np.argsort(place.ravel(), kind="stable")
        new = group_starts(place.ravel()[order])
        lead = np.flatnonzero(new)
        nth = np.arange(len(ids)) - lead[np.cumsum(new) - 1]
        held = np.full((len(kinds), copies), np.iinfo(np.int64).min)
        held[place.ravel()[order][nth < copies], nth[nth < copies]] = ids[order][nth < copies]
        links, entry = build_graph(_directions(kinds))
        cells = {"vectors": kinds, "ids": held, "links": links.astype(np.int32), "entry": entry.astype(np.int32)}
        return pa.table(
            {"size": [size], "shard": [table["shard"][0].as_py()]} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in cells.items()}
        )

    return run


def search_shard(count: int, beam: int):
    """The ``count`` nearest vectors of a shard for each query of a block."""

    def run(queries: pa.Table, index: pa.Table) -> pa.Table:
        none = {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}
        if not len(queries) or not len(index):
            return pa.table(none)
        size, copies = index["size"][0].as_py(), count + 1

        def cell(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(index[name][0].as_py(), kind)

        vectors, ids = cell("vectors", np.float64).reshape(-1, size), cell("ids", np.int64).reshape(-1, copies)
        links, entry = cell("links", np.int32).reshape(len(vectors), -1), cell("entry", np.int32)
        directions, out = _directions(vectors), []
        asked, points = _one_per_id(queries["query_id"].to_numpy(), _matrix(queries["vector"], size))
        for low in range(0, len(asked), BATCH):
            query, point = asked[low : low + BATCH], points[low : low + BATCH]
            found, _ = beam_search(directions, links, _directions(point), entry, beam)
            row, column = np.nonzero(found >= 0)
            place = found[row, column]
            a, b = point[row], vectors[place]
            a, b = a / np.abs(a).max(1, keepdims=True), b / np.abs(b).max(1, keepdims=True)
            score = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
            row, score, near = np.repeat(row, copies), np.repeat(score, copies), ids[place].ravel()
            real = (near != np.iinfo(np.int64).min) & (near != query[row])
            row, score, near = row[real], score[real], near[real]
            order = np.lexsort((near, -score, row))
            row, score, near = row[order], score[order], near[order]
            lead = np.flatnonzero(group_starts(row))
            best = np.arange(len(row)) - np.repeat(lead, np.diff(np.r_[lead, len(row)])) < count
            out.append(pa.table({"query_id": query[row[best]], "vec_id": near[best], "score": score[best]}))
        return pa.concat_tables(out)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, beam: int = 2 * BEAM) -> DataFrame:
    """The ``count`` vectors nearest to each query by cosine: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. A query never finds its own
    id. Equal scores go to the smaller id. The search is approximate; scores
    are exact, in double precision. Vectors without a direction or an id take
    no part, and vectors of different length never meet. Rows that share an id
    are one vector, the smallest of theirs.
    """

    def prepared(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        return df.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).withColumn("size", F.size("vector").cast("long"))

    vectors, queries = prepared(vectors), prepared(queries)
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    index = materialize(
        vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("long")).groupBy("size", "shard").applyInArrow(
            index_shard(count + 1), "size long, shard long, vectors binary, ids binary, links binary, entry binary"
        ),
        "vector-graph",
    )
    # Every block of queries visits every shard.
    asked = queries.select(
        F.col("vec_id").alias("query_id"), "vector", "size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
    )
    visited = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = (
        asked.groupBy("size", "shard", "block").cogroup(visited.groupBy("size", "shard", "block"))
        .applyInArrow(search_shard(count, beam), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector of ``embeddings``."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
