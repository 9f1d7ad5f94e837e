"""Nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import math
import os

import numpy as np

from claimspark.llm import vector_graph
from claimspark.llm.vector_graph import nearest, nearest_job

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray) -> dict[int, list[int]]:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit[queries] @ unit.T
    return {
        int(ids[q]): [int(ids[i]) for i in np.lexsort((ids, -np.round(row, 12))) if i != q][:5] for q, row in zip(queries, scores)
    }


def test_most_true_neighbours_are_found(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    found = nearest_job(spark, folder).collect()
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    expected = plain(ids, vectors, np.flatnonzero(ids % 50 == 0))
    assert len({(r.query_id, r.vec_id) for r in found}) == len(found) == 5 * len(expected)
    hits = sum(r.vec_id in expected[r.query_id] for r in found)
    assert hits >= 0.95 * len(found)


def test_odd_vectors_copies_and_small_tables(spark):
    nan, inf = math.nan, math.inf
    rows = [(i, [1.0, 2.0], 0, "") for i in range(30, 0, -1)]
    rows += [(100, [2.0, 4.0], 0, ""), (101, [1.0, 0.0], 0, ""), (102, [0.0, 0.0], 0, ""), (103, None, 0, ""), (104, [nan, 1.0], 0, "")]
    rows += [(105, [1.0, None], 0, ""), (106, [inf, 1.0], 0, ""), (107, [], 0, ""), (108, [1.0, 2.0, 3.0], 0, ""), (None, [1.0, 2.0], 0, "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = nearest(vectors, vectors.where("vec_id in (3, 102, 104, 108)")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(3, i, v) for i, v in enumerate([1, 2, 4, 5, 6], 1)]
    assert all(math.isclose(r.score, 1) for r in found)
    few = vectors.where("vec_id in (5, 101)")
    assert [(r.query_id, r.vec_id) for r in nearest(few, few).orderBy("query_id").collect()] == [(5, 101), (101, 5)]
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_rows_that_share_an_id_are_one_vector(spark):
    rows = [(i, [float(i), 1.0], 0, "") for i in range(1, 9)]
    rows += [(3, [3.0, 1.0], 0, ""), (4, [400.0, 1.0], 0, "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = nearest(vectors, vectors.where("vec_id = 3")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 4), (2, 5), (3, 2), (4, 6), (5, 7)]


def test_several_full_shards_are_searched_well(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(20_000, 16)), 3)
    table = spark.createDataFrame([(i, v, 0, "") for i, v in enumerate(vectors.tolist())], SCHEMA).repartition(4)
    found = nearest(table, table.where("vec_id % 200 = 0")).collect()
    expected = plain(np.arange(len(vectors)), np.asarray(vectors, np.float32).astype(np.float64), np.arange(0, len(vectors), 200))
    assert len({(r.query_id, r.vec_id) for r in found}) == len(found) == 500
    assert sum(r.vec_id in expected[r.query_id] for r in found) >= 0.95 * len(found)


def test_no_vector_is_linked_twice():
    vectors = np.random.default_rng(2).normal(size=(3000, 8)).astype(np.float32)
    links, _ = vector_graph.build_graph(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    ordered = np.sort(links, 1)
    assert not ((ordered[:, 1:] == ordered[:, :-1]) & (ordered[:, 1:] >= 0)).any()


def test_tight_clusters_larger_than_the_beam_are_searched_well():
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(10, 32)), 400, 0) + 0.05 * rng.normal(size=(4000, 32))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    links, entry = vector_graph.build_graph(vectors)
    queries = vectors[rng.choice(len(vectors), 400, replace=False)]
    found, _ = vector_graph.beam_search(vectors, links, queries, entry, vector_graph.BEAM)
    nearest = np.argsort(-(queries @ vectors.T), 1)[:, :10]
    assert np.mean([len({*a[:10]} & {*b}) / 10 for a, b in zip(found.tolist(), nearest.tolist())]) > 0.85
