"""Exact top-k search by inner product with block-at-a-time pruning.

The vectors are put in an order in which similar ones are neighbours, and cut
into ranges of it, the blocks.  A block keeps the largest and smallest value of
each component.  They bound what any of its vectors can score for a query.  A query visits the blocks from the highest bound down,
scores all vectors of a block at once, and stops when the next bound is below
its k-th best score, so no better match can be left.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbusline.llm.common import prepare
from nimbusline.sources.tables import read_table

K = 5

#: Vectors in a block.
BLOCK = 256

#: Components that a task holds of the searched vectors, and of the queries.
#: A vector is sent once for each lot of queries, so lots are large.
SHARD_VALUES = 1 << 21
LOT_VALUES = 1 << 22

#: Queries that a task scores at once.
QUERIES_AT_ONCE = 2048

#: A component counts as floor(SCALE * component).
SCALE = 256

#: Queries are the vectors whose id is divisible by this.
QUERY_STEP = 50

FOUND = "query_id long, vec_id long, score long"


def _matrix(rows: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their vectors, one for each id."""
    values = np.zeros((len(rows), width))
    for i, vector in enumerate(rows["vector"]):
        values[i, : len(vector)] = vector
    values, ids = np.floor(values * SCALE), rows["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*values.T[::-1], ids))
        order = order[np.append(True, np.diff(ids[order]) != 0)]
    return ids[order], values[order]


def blocks_of(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors, and where in it each block starts.

    Too large a range is halved at the median of its most spread component, so
    a block holds similar vectors and bounds their scores closely.  Within a
    block the order is the given one.
    """
    done, open_ranges = [], [np.arange(len(vectors))]
    while open_ranges:
        rows = open_ranges.pop()
        if len(rows) <= BLOCK:
            done.append(np.sort(rows))
            continue
        widest = np.argmax(np.ptp(vectors[rows], axis=0))
        halves = np.argpartition(vectors[rows, widest], len(rows) // 2)
        open_ranges += [rows[halves[len(rows) // 2 :]], rows[halves[: len(rows) // 2]]]
    return np.concatenate(done), np.cumsum([0, *map(len, done[:-1])])


def best_matches(ids: np.ndarray, vectors: np.ndarray, starts: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The k best (ids, scores) for each query, and how many blocks were scored
    in all; a score of -inf marks an empty place.  Blocks begin at ``starts``,
    and ``ids`` rise within each."""
    if np.abs(queries).sum(axis=1).max() * np.abs(vectors).max(initial=0) >= 2**53:
        vectors, queries = vectors.astype(np.longdouble), queries.astype(np.longdouble)  # exact for all scores that fit a long
    ends = np.append(starts[1:], len(ids))
    highs, lows = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), -np.inf, dtype=vectors.dtype)
    found, scored = np.zeros((len(queries), k), dtype=np.int64), 0
    for visit in range(len(starts)):
        block = order[:, visit]
        going = bounds[np.arange(len(queries)), block] >= scores[:, -1]
        if not going.any():
            break
        scored += going.sum()
        for b in np.unique(block[going]):
            rows = np.flatnonzero(going & (block == b))
            own = slice(starts[b], ends[b])
            new = queries[rows] @ vectors[own].T
            new[query_ids[rows, None] == ids[own]] = -np.inf
            top = np.argsort(-new, axis=1, kind="stable")[:, :k]  # ids rise, so of equal scores the smaller id comes first
            all_scores = np.hstack([scores[rows], np.take_along_axis(new, top, axis=1)])
            all_ids = np.hstack([found[rows], ids[own][top]])
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(all_scores, top, axis=1), np.take_along_axis(all_ids, top, axis=1)
    return found, scores, int(scored)


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.toDF("id", "vector").where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Both frames have two columns, an id (long) and an array of numbers.
    Returns query_id, rank (from 1), vec_id and score; of equal scores the
    smaller vec_id ranks first.  A query never finds its own id.  Rows with a
    null id, a null vector, or a null or non-finite component take no part.
    Missing components of shorter vectors count as zero.  Of rows with the same
    id the one with the smallest components counts.

    Queries and vectors are dealt to lots and shards of bounded size by hash,
    and each pair of a lot and a shard is searched on its own.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, query_width or 0, 1)
    shards, lots = max(1, ceil(rows * width / SHARD_VALUES)), max(1, ceil(asked * width / LOT_VALUES))

    def part(of: int):
        return F.pmod(F.xxhash64("id"), F.lit(of)).cast("int")

    def all_of(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(searched: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if searched.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        query_ids, query_vectors = _matrix(asking, width)
        ids, values = _matrix(searched, width)
        order, starts = blocks_of(values)
        ids, values = ids[order], values[order]
        parts = range(0, len(query_ids), QUERIES_AT_ONCE)
        found, scores = map(np.concatenate, zip(*(best_matches(ids, values, starts, query_ids[p : p + QUERIES_AT_ONCE], query_vectors[p : p + QUERIES_AT_ONCE], k)[:2] for p in parts)))
        real = scores > -np.inf
        return pd.DataFrame({"query_id": np.repeat(query_ids, k)[real.ravel()], "vec_id": found[real], "score": scores[real].astype(np.int64)})

    searched = vectors.select("id", "vector", part(shards).alias("shard"), all_of(lots).alias("lot")).groupBy("shard", "lot")
    asking = queries.select("id", "vector", part(lots).alias("lot"), all_of(shards).alias("shard")).groupBy("shard", "lot")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    matches = searched.cogroup(asking).applyInPandas(search, FOUND)
    return matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other vectors of every fiftieth embedding."""
    prepare(spark)
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_matches(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
