"""Exact nearest vectors by integer inner product, from an impact-ordered index.

Each task holds a block of vectors and a block of queries.  The vectors are
ordered by the dimension in which they have most impact, and cut into segments
that know the greatest and least value of every dimension.  These bound the
scores that a segment can give.  Queries are ordered the same way and asked in
batches of similar ones, the most promising segments first; a query passes over
the segments that can no longer change its best scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task handles at a time.  Small tables are cut
#: into up to SPREAD blocks, large ones into blocks of at most VECTOR_BLOCK.
VECTOR_BLOCK, QUERY_BLOCK = 65_536, 16_384
SMALL_BLOCK, SPREAD = 8192, 64
#: Vectors of a segment, and queries that are asked together.
SEGMENT, BATCH = 512, 256


def impact_order(vectors: np.ndarray) -> np.ndarray:
    """Positions of ``vectors`` by the signed dimension in which each has most
    impact, and by that impact."""
    rows = np.arange(len(vectors))
    most = np.abs(vectors).argmax(axis=1)
    value = vectors[rows, most]
    return np.lexsort((value, most))


class ImpactIndex:
    """Segments of a block of integer vectors in impact order.

    Numbers are doubles where these are exact for all sums, which is faster.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = impact_order(vectors)
        cuts = range(0, len(order), SEGMENT)
        self.segments = [(ids[order[at : at + SEGMENT]], vectors[order[at : at + SEGMENT]]) for at in cuts]
        self.greatest = np.stack([rows.max(axis=0) for _, rows in self.segments])
        self.least = np.stack([rows.min(axis=0) for _, rows in self.segments])

    def best(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query the ``k`` best vectors with other ids than its ``own``:
        positions of the queries, ids and scores."""
        nothing = -np.inf if queries.dtype == np.float64 else np.iinfo(np.int64).min
        bounds = np.maximum(queries, 0) @ self.greatest.T + np.minimum(queries, 0) @ self.least.T
        floor = np.full(len(queries), nothing)
        asks, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, queries.dtype)
        for segment in np.argsort(-bounds.max(axis=0), kind="stable"):
            open_ = np.nonzero(bounds[:, segment] >= floor)[0]
            if not len(open_):
                continue
            names, rows = self.segments[segment]
            found = queries[open_] @ rows.T
            found[own[open_, None] == names] = nothing
            if len(names) > k:
                floor[open_] = np.maximum(floor[open_], np.partition(found, -k, axis=1)[:, -k])
            query, row = np.nonzero((found >= floor[open_, None]) & (found > nothing))
            asks = np.concatenate([asks, open_[query]])
            ids, scores = np.concatenate([ids, names[row]]), np.concatenate([scores, found[query, row]])
            order = np.lexsort((ids, -scores, asks))
            asks, ids, scores = asks[order], ids[order], scores[order]
            rank = np.arange(len(asks)) - np.searchsorted(asks, asks)
            last = rank == k - 1
            floor[asks[last]] = scores[last]
            asks, ids, scores = asks[rank < k], ids[rank < k], scores[rank < k]
        return asks, ids, scores


def _matrix(vectors: pd.Series) -> np.ndarray:
    width = max(map(len, vectors), default=0)
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_list()).astype(np.int64)
    return np.stack([np.pad(np.asarray(v, np.int64), (0, width - len(v))) for v in vectors])


def nearest(table: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for ``queries`` against ``table``.

    Both have ``vec_id`` and ``embedding``; components become
    ``floor(scale * x)``.  A vector never finds its own id.  Ties go to the
    smaller id.  Vectors that are NULL or hold a NULL or non-finite component,
    and rows without an id, take no part; rows repeated whole count once.
    Missing components of shorter vectors count as 0.
    """

    def whole(df: DataFrame) -> DataFrame:
        real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        digits = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
        usable = df.where(F.col("vec_id").isNotNull() & F.forall("embedding", real) & (F.size("embedding") > 0))
        return usable.select("vec_id", digits.alias("vector")).distinct()

    vectors, asked = whole(table), whole(queries)
    rows = vectors.count()
    vector_blocks = max(1, -(-rows // VECTOR_BLOCK), min(SPREAD, -(-rows // SMALL_BLOCK)))
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    left = vectors.withColumn("v", block(vector_blocks)).withColumn("q", every(query_blocks))
    right = asked.withColumn("q", block(query_blocks)).withColumn("v", every(vector_blocks))

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(rows) and len(wanted):
            both = _matrix(pd.concat([rows["vector"], wanted["vector"]]))
            if both.shape[1] * float(np.abs(both).max()) ** 2 < 2**53:
                both = both.astype(np.float64)
            index = ImpactIndex(rows["vec_id"].to_numpy(), both[: len(rows)])
            own, queries = wanted["vec_id"].to_numpy(), both[len(rows) :]
            order = impact_order(queries)
            for batch in (order[at : at + BATCH] for at in range(0, len(order), BATCH)):
                asks, ids, scores = index.best(own[batch], queries[batch], k)
                found.append(pd.DataFrame({"query_id": own[batch][asks], "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(found)

    best = (
        left.groupBy("v", "q")
        .cogroup(right.groupBy("v", "q"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
