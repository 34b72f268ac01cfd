"""Link documents whose sets of word n-grams have a high Jaccard similarity.

A set that is linked to another shares all but a few of its n-grams with it.  So
whatever the order of all n-grams, the two share one of the first few; these are
the set's prefix.  A pair has to pass this filter under several orders.  Pairs
are not written out for it: the first order deals the sets into cells that no
link leaves, and every further order divides the cells.  Only what is left in a
cell together is compared.

Before that, a first filter spares most documents the work: of the n-grams with
the smallest hashes, a linked set shares all but a few.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected
from tablewright.llm.frames import stored

#: Part of a set, in percent, that the first filter looks at, at least.
FIRST = 20
#: Orders that have to agree on a pair.
ORDERS = 3
#: Sets that are compared at a time; larger cells are compared block by block.
BLOCK = 2000
#: Up to so many row hashes (8 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def ngram_hashes(text: str | None, words: int) -> np.ndarray:
    """The distinct hashes of a text's n-grams, in ascending order.  A-Z count as
    a-z; a text of fewer words is one n-gram, and one without words has none."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(parts))
    spans = map(slice, starts[: len(parts) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = map(xxhash.xxh3_64_intdigest, map(joined.__getitem__, spans), repeat(0))
    return np.unique(np.fromiter(hashes, np.uint64, len(parts) - width + 1))


def _sets(text: Column, words: int, part: int) -> Column:
    """A struct of each text's n-gram set: ``n`` (its size), ``key`` (its hash,
    NULL for an empty set) and ``ngrams``, the first ``part`` percent of it."""

    @F.pandas_udf("n long, key long, ngrams array<long>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for start in range(0, len(texts), 500):
                found = [ngram_hashes(text, words) for text in texts[start : start + 500]]
                keys = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in found]
                firsts = [s[: -(-part * len(s) // 100)].view(np.int64) for s in found]
                yield pd.DataFrame({"n": [len(s) for s in found], "key": pd.Series(keys, dtype="Int64"), "ngrams": firsts})

    return sets(text)


def _first(percent: int) -> int:
    """Part of each set, in percent, that the first filter looks at."""
    return max(FIRST, 100 - percent)


def _spare(percent: int) -> Column:
    """How many of its ``n`` n-grams a linked set may have for itself."""
    return (F.col("n") - F.ceil(F.col("n") * percent / 100)).cast("int")


def _shared(rows: DataFrame) -> DataFrame:
    """The n-grams that several sets have, and how many: ``ngram, rows``.  Every
    set names an n-gram once."""
    return rows.groupBy("ngram").agg(F.count("*").alias("rows")).where("rows > 1")


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """The ``key`` of each set that may be linked, from the n-grams with the
    smallest hashes."""
    rows = sets.select("key", F.explode("ngrams").alias("ngram"))
    shared = rows.join(_shared(rows).select("ngram"), "ngram").groupBy("key").agg(F.count("*").alias("shared"))
    needed = F.ceil(F.col("n") * _first(percent) / 100) - _spare(percent)
    return shared.join(sets.select("key", "n"), "key").where(F.col("shared") >= needed).select("key")


def _cells(sets: DataFrame, percent: int) -> DataFrame:
    """``key, cell`` of the ``sets`` (``key, n, shared``) that share a cell with
    others: under each order, the sets of a cell are connected by prefixes."""
    cells = sets.select("key", F.lit(0).cast("long").alias("cell"))
    # n-grams that no other set has come first in every order
    width = _spare(percent) - (F.col("n") - F.size("shared")) + 1
    for order in range(ORDERS):
        ranked = F.transform("shared", lambda x: F.struct(x["rarity"], F.xxhash64(F.lit(order), x["ngram"]), x["ngram"].alias("ngram")))
        prefix = F.slice(F.array_sort(ranked), F.lit(1), width)
        rows = sets.withColumn("found", F.explode(prefix)).select("key", F.col("found.ngram").alias("ngram")).join(cells, "key")
        hubs = rows.groupBy("cell", "ngram").agg(F.min("key").alias("hub"))
        links = rows.join(hubs, ["cell", "ngram"]).where("key <> hub")
        cells = connected(links, "key", "hub").select(F.col("node").alias("key"), F.col("root").alias("cell"))
    return cells


def linked_sets(keys: np.ndarray, sizes: np.ndarray, ngrams: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all sets and connect those that links reach: each with the first
    of its group.  ``ngrams`` may lack those that only one set has."""
    owner = np.repeat(np.arange(len(keys)), [len(x) for x in ngrams])
    _, column = np.unique(np.concatenate(ngrams), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(keys), len(keys)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        low, high = np.searchsorted(column, (start, start + 2048))
        table = np.zeros((len(keys), 2048), np.float32)
        table[owner[low:high], column[low:high] - start] = 1
        common += table @ table.T
    group, found = np.full(len(keys), -1), 0
    for first in range(len(keys)):
        front = np.array([first] if group[first] < 0 else [], int)
        while len(front):
            group[front] = first
            open_ = np.nonzero(group < 0)[0]
            near = np.zeros(len(open_), bool)
            for one in front:
                both = common[one, open_].astype(np.int64)
                near |= 100 * both >= percent * (sizes[one] + sizes[open_] - both)
            front = open_[near]
    other = group != np.arange(len(keys))
    return keys[other], keys[group[other]]


def _links(sets: DataFrame, cells: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the sets within each cell.  The sets of a
    large cell are dealt into blocks, and every two blocks are compared."""
    blocks = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = (
        sets.select("key", "n", F.col("shared.ngram").alias("ngrams"))
        .join(cells.join(blocks, "cell"), "key")
        .select("cell", "key", "n", "ngrams", own.alias("own"), other.alias("other"))
        .select("cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "key", "n", "ngrams")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = linked_sets(rows["key"].to_numpy(), rows["n"].to_numpy(), list(rows["ngrams"]), percent)
        return pd.DataFrame({"a": a, "b": b})

    return rows.groupBy("cell", "low", "high").applyInPandas(compare, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id, n_ngrams, component_id`` for every row of ``docs``.

    Documents are linked if their sets of n-grams of ``words`` words have a
    Jaccard similarity of at least ``percent`` percent; ``component_id`` is the
    smallest ``doc_id`` that links reach.  NULL, empty and blank texts have no
    n-grams and are linked with nothing.  Repeated rows stay repeated.  A NULL
    ``doc_id`` is never the smallest.  N-grams and sets are told apart by 64-bit
    hashes.  An empty table gives an empty result.

    The work grows with the square of a cell only: of documents that are nearly
    alike but differ in their sets.  Copies are one set.
    """
    row = F.xxhash64("doc_id", "text")
    sets = docs.select("doc_id", row.alias("row"), _sets(F.col("text"), words, _first(percent)).alias("set"))
    sets = sets.select("doc_id", "row", "set.*")
    found = stored(sets.drop("ngrams"))  # to hash all texts again takes less than to store their n-grams
    filled = found.where("key is not null")
    once = sets.where("key is not null").groupBy("key").agg(F.first(F.struct("n", "ngrams")).alias("set")).select("key", "set.*")
    rows = stored(filled.groupBy("key").agg(F.min("row").alias("row")).join(_candidates(once, percent), "key").select("row"))
    if rows.count() <= BROADCAST_ROWS:
        rows = F.broadcast(rows)
    again = docs.select(row.alias("row"), "text").join(rows, "row", "left_semi").dropDuplicates(["row"])
    whole = stored(again.select(_sets(F.col("text"), words, 100).alias("set")).select("set.*"))
    ngrams = whole.select("key", "n", F.explode("ngrams").alias("ngram"))
    rarity = _shared(ngrams).select("ngram", F.floor(F.log2("rows")).alias("rarity"))
    shared = ngrams.join(rarity, "ngram").groupBy("key", "n").agg(F.collect_list(F.struct("rarity", "ngram")).alias("shared"))
    sets = stored(shared.where(F.col("n") - F.size("shared") <= _spare(percent)))
    roots = connected(_links(sets, _cells(sets, percent), percent), "a", "b").withColumnRenamed("node", "key")

    lowest = filled.groupBy("key").agg(F.min("doc_id").alias("low"))
    lowest = lowest.join(roots, "key", "left")
    reached = lowest.where("root is not null").groupBy("root").agg(F.min("low").alias("reached"))
    named = lowest.join(reached, "root", "left").select("key", F.coalesce("reached", "low").alias("component"))
    return found.join(named, "key", "left").select(
        "doc_id", F.col("n").alias("n_ngrams"), F.coalesce("component", "doc_id").alias("component_id")
    )
