"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import stored

#: Up to so many links (16 bytes each) are followed within one task.
LINKS_IN_ONE_TASK = 1_000_000


def _lowest(pairs: DataFrame) -> DataFrame:
    """For each ``u``: the smallest of itself and its neighbours ``v``."""
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node, root`` for every linked node; ``root`` is the smallest
    node that can be reached.

    Each round hangs the larger neighbours of every node, then the smaller
    ones, under the smallest node in reach, until all links are stars.  Minima
    are aggregated before each shuffle and the joins are plain equality joins,
    so a node with very many links is split by adaptive execution.  NULL nodes
    and links from a node to itself say nothing and are left out.  An empty
    table gives an empty result.
    """
    edges = stored(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where("u <> v")
        .distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        ).distinct()
        low = _lowest(large)
        small = (
            large.join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(low.select("u", F.col("m").alias("v")))
            .where("u <> v")
            .distinct()
        )
        edges = stored(small)
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before or not now[0]:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def smallest_in_reach(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links from ``a`` to ``b``, and the smallest node that each
    can reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(new, end, low)
        new = new[new]  # halves the way to the root
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def connected(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, root`` as from :func:`components`, for links between numbers.

    A bounded number of links is followed within one task, which spares many
    small jobs; more links are contracted by shuffles.
    """
    edges = stored(links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct())
    if edges.count() > LINKS_IN_ONE_TASK:
        return components(edges, "a", "b")

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [batch.to_numpy(np.int64) for batch in batches]
        if found:
            nodes, roots = smallest_in_reach(*np.concatenate(found).T)
            yield pd.DataFrame({"node": nodes, "root": roots})

    return stored(edges.coalesce(1).mapInPandas(follow, "node long, root long"))
