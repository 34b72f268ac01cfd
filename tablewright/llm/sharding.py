"""Cut a corpus into shards of near equal bytes without parting equal texts.

Groups of equal texts lie in hash order, and each shard is a run of them.  The
smallest capacity that lets all groups fit is found by binary search; a greedy
pass tells whether a capacity will do.  The search sees sums over key ranges
and looks closer only where a cut may fall.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import numbered, stored

#: Key bits of the first ranges, and of each closer look.
FIRST_BITS, MORE_BITS = 14, 8


@dataclass
class Ranges:
    """Key ranges in order: the last key, bytes and number of groups of each."""

    rows: list[tuple[int, int, int]]

    def __post_init__(self):
        self.ends = [0, *accumulate(size for _, size, _ in self.rows)]

    def reach(self, start: int, capacity: int, loose: bool) -> int:
        """The farthest cut within ``capacity`` of ``start``; ``loose`` also
        cuts anywhere inside a range of several groups."""
        at = bisect_right(self.ends, start + capacity) - 1
        inside = loose and at < len(self.rows) and self.rows[at][2] > 1
        return start + capacity if inside else self.ends[at]

    def cuts(self, start: int, capacity: int, shards: int, loose: bool = False) -> list[int]:
        found = []
        for _ in range(shards):
            start = min(self.reach(start, capacity, loose), self.ends[-1])
            found.append(start)
        return found

    def capacity(self, least: int, shards: int, loose: bool = False) -> int:
        """The smallest capacity, from ``least``, with which all bytes fit."""
        low, high = least, max(least, self.ends[-1])
        while low < high:
            middle = (low + high) // 2
            if self.cuts(0, middle, shards, loose)[-1] == self.ends[-1]:
                high = middle
            else:
                low = middle + 1
        return low


def shard_keys(groups: DataFrame, shards: int) -> list[int]:
    """The last keys of all shards but the last, for groups ``key, size``."""
    bits = FIRST_BITS

    def summed(rows: DataFrame, bits: int) -> list[tuple[int, int, int]]:
        by_range = F.shiftright("key", 64 - bits)
        found = rows.groupBy(by_range.alias("range")).agg(F.sum("size"), F.count("*")).collect()
        return [((r[0] + 1 << 64 - bits) - 1, r[1], r[2]) for r in found]

    largest = groups.agg(F.max("size")).first()[0]
    if largest is None:
        return []
    ranges = Ranges(sorted(summed(groups, bits)))
    while True:
        low, high = ranges.capacity(largest, shards, loose=True), ranges.capacity(largest, shards)
        if low == high:
            break
        near, far = ranges.cuts(0, low, shards), ranges.cuts(0, high, shards, loose=True)
        closer = {
            at
            for a, b in zip(near, far, strict=True)
            for at in range(bisect_right(ranges.ends, a) - 1, min(bisect_right(ranges.ends, b), len(ranges.rows)))
            if ranges.rows[at][2] > 1
        }
        old = 64 - bits
        chosen = [ranges.rows[at][0] >> old for at in closer if ranges.rows[at][0] + 1 & (1 << old) - 1 == 0]
        bits = min(64, bits + MORE_BITS)
        finer = summed(groups.where(F.shiftright("key", old).isin(chosen)), bits)
        gone = {((c + 1) << old) - 1 for c in chosen}
        ranges = Ranges(sorted([r for r in ranges.rows if r[0] not in gone] + finer))
    keys, start = [], 0
    for left in range(shards, 1, -1):  # as even as the capacity allows
        even = ranges.reach(start, -(-(ranges.ends[-1] - start) // left), loose=False)
        if even == start or ranges.cuts(even, high, left - 1)[-1] < ranges.ends[-1]:
            even = ranges.reach(start, high, loose=False)
        start = even
        last = bisect_right(ranges.ends, start) - 2
        keys.append(ranges.rows[last][0])
    return keys


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` for every row.

    ``size`` is the text's UTF-8 bytes plus 8 for its length; NULL texts count
    as such and form a group of their own.  Shards count from 0; ``slot``
    numbers the rows of a shard gaplessly from 0.  Texts of equal 64-bit hash
    stay together.  An empty table gives no rows; with fewer groups than
    shards, some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64("text").alias("key"),
        )
    )
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")))
    keys = shard_keys(groups, shards)
    shard = sum((F.when(F.col("key") > key, 1).otherwise(0) for key in keys), F.lit(0))
    placed = rows.withColumn("shard", shard.cast("int"))
    return numbered(placed, "shard", ["doc_id", "key"], "slot", parts=1024).drop("key")
