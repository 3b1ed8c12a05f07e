"""Matches against scoring every pair."""

import math
import random

import numpy as np

from nimbusline.llm import vector_search
from nimbusline.llm.common import prepare
from nimbusline.llm.vector_search import best_matches, blocks_of, top_matches, vector_search_job

SCHEMA = "vec_id long, embedding array<float>"


def by_hand(vectors, queries, k=5):
    usable = lambda rows: {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out, vectors = set(), usable(vectors)
    for q, a in usable(queries).items():
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q)
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return out


def found(spark, vectors, queries):
    prepare(spark)
    return {tuple(r) for r in top_matches(spark.createDataFrame(vectors, SCHEMA), spark.createDataFrame(queries, SCHEMA)).collect()}


def test_matches_over_many_blocks_shards_and_lots(spark, monkeypatch):
    rng = random.Random(6)
    centre = [[rng.choice([-0.5, 0.25, 0.75]) for _ in range(6)] for _ in range(9)]
    vectors = [(i, [x + rng.choice([0, 0, 0.125]) for x in centre[i // 300]]) for i in range(2500)]
    monkeypatch.setattr(vector_search, "SHARD_VALUES", 6000)
    monkeypatch.setattr(vector_search, "LOT_VALUES", 150)
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 7)
    assert found(spark, vectors, vectors[::50]) == by_hand(vectors, vectors[::50])


def test_clustered_vectors_skip_most_blocks():
    rng = np.random.default_rng(6)
    centres = rng.integers(-200, 200, (40, 16))
    vectors = (centres[rng.integers(0, 40, 20_000)] + rng.integers(-5, 6, (20_000, 16))).astype(float)
    order, starts = blocks_of(vectors)
    assert sorted(order) == list(range(20_000))
    queries = vectors[:100]
    found, scores, scored = best_matches(order, vectors[order], starts, np.arange(100), queries, 5)
    exact = queries @ vectors.T
    exact[np.arange(100), np.arange(100)] = -np.inf
    assert (scores == -np.sort(-exact, axis=1)[:, :5]).all() and (found == np.argsort(-exact, axis=1, kind="stable")[:, :5]).all()
    assert scored < 0.2 * 100 * len(starts)


def test_odd_vectors(spark):
    odd = [(1, None), (None, [1.0, 1.0]), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("-inf"), 1.0]), (5, []), (6, [1.0]), (7, [2.0**30, -(2.0**20)]), (8, [-1.0, 2.0**22, 3.0]), (8, [-1.0, 2.0**22, 3.0])]
    assert found(spark, odd, odd) == by_hand(odd, odd)
    assert found(spark, odd, []) == found(spark, [], odd) == set()


def test_job_on_the_tables(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert {tuple(r) for r in vector_search_job(spark, sf001).collect()} == by_hand(rows, [r for r in rows if r[0] % 50 == 0])
