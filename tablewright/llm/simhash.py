"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``2 r`` bits always share a variant:
flip half of the differing bits in one and the other half in the other.  So
every fingerprint stands for all its variants within ``r`` bits, and whatever
meets at a variant is linked.  Only the leading bits of the variants are
shuffled; each task writes out the rest of them for its own leading bits.
Where many fingerprints are alike, more leading bits deal them to more tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import components
from tablewright.llm.frames import own_columns, stored

#: Variants that are written out at a time, at most; each takes up to 100 bytes.
GROUP_VARIANTS = 4_000_000
#: By so many more leading bits a group with more variants is split.
SPLIT_BITS = 6
#: Hashes turned into bits at a time, which bounds memory for very long texts.
BLOCK = 1 << 20
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def simhash(text: str | None, shingle: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles.

    A-Z count as a-z.  A bit is set if more than half of the shingles' XXH64
    hashes have it.  A text of fewer words is one shingle; none gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = map(joined.__getitem__, map(slice, starts[at : at + BLOCK], ends[at : at + BLOCK]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, spans, repeat(seed)), "<u8").view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            ones[8 * byte : 8 * byte + 8] += np.bincount(hashes[:, byte], minlength=256) @ _BITS
    return sum(1 << int(bit) for bit in np.nonzero(2 * ones > len(starts))[0])


def simhash_column(text: Column, shingle: int) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def _masks(bits: int, most: int) -> list[int]:
    """All numbers of ``bits`` bits of which at most ``most`` are set."""
    return [sum(1 << b for b in on) for n in range(most + 1) for on in combinations(range(bits), n)]


def meeting(prints: np.ndarray, lead: int, lead_bits: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Link the fingerprints whose variants with the leading bits ``lead`` meet.

    All members of a variant lie within ``2 radius`` bits of each other, so
    each is linked to the first alone; the links returned are a forest of at
    most one link a fingerprint.
    """
    rest = 64 - lead_bits
    spent = np.bitwise_count((prints >> np.uint64(rest)) ^ np.uint64(lead)) if lead_bits else np.zeros(len(prints), int)
    low = prints & np.uint64((1 << rest) - 1)
    variants, owners = [], []
    for used in range(radius + 1):
        own = np.nonzero(spent == used)[0]
        masks = np.array(_masks(rest, radius - used), np.uint64)
        variants.append((low[own][:, None] ^ masks).ravel())
        owners.append(np.repeat(own.astype(np.int32), len(masks)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    ordered = np.sort(variants)
    shared = np.zeros(1 << 20, bool)  # by the last bits of the variants that occur twice
    shared[ordered[1:][ordered[1:] == ordered[:-1]] & np.uint64(len(shared) - 1)] = True
    maybe = shared[variants & np.uint64(len(shared) - 1)]
    variants, owners = variants[maybe], owners[maybe]
    order = np.lexsort((owners, variants))
    variants, owners = variants[order], owners[order]
    begins = np.ones(len(variants), bool)
    begins[1:] = variants[1:] != variants[:-1]
    first = owners[np.nonzero(begins)[0][np.cumsum(begins) - 1]]
    pairs = np.unique(np.stack([first, owners], 1)[first != owners], axis=0)
    a, b = pairs[:, 0], pairs[:, 1]
    near = np.bitwise_count(prints[a] ^ prints[b]) <= 2 * radius
    a, b = a[near], b[near]
    label = np.arange(len(prints))
    while True:  # the smallest position in reach, by halving the way there
        low_end = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low_end)
        np.minimum.at(new, b, low_end)
        np.minimum.at(new, label[a], low_end)
        np.minimum.at(new, label[b], low_end)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = np.nonzero(label != np.arange(len(prints)))[0]
    return prints[linked], prints[label[linked]]


def _reach(bits: int, radius: int) -> int:
    """How many variants within ``radius`` bits a number of ``bits`` bits has."""
    return sum(comb(bits, n) for n in range(radius + 1))


def _dealt(rows: DataFrame, lead_bits: int, more: int, radius: int) -> DataFrame:
    """``print, lead, spent`` for each start of ``lead_bits + more`` bits that
    variants of the ``rows`` have; ``spent`` counts the bits flipped in it."""
    own = F.shiftrightunsigned("print", 64 - lead_bits - more).bitwiseAND(F.lit((1 << more) - 1))
    masks = F.array(*(F.struct(F.lit(m).alias("mask"), F.lit(m.bit_count()).alias("flips")) for m in _masks(more, radius)))
    left = F.filter(masks, lambda m: m.flips + F.col("spent") <= radius)
    lead = lambda m: F.shiftleft("lead", more).bitwiseOR(own.bitwiseXOR(m.mask))
    starts = F.transform(left, lambda m: F.struct(lead(m).alias("lead"), (m.flips + F.col("spent")).alias("spent")))
    return rows.select("print", F.explode(starts).alias("start")).select("print", "start.*")


def variant_groups(distinct: DataFrame, radius: int, most: int = GROUP_VARIANTS) -> DataFrame:
    """Deal the fingerprints ``print`` into groups ``lead_bits, lead`` by the
    leading bits of their variants within ``radius`` bits.

    Groups of more than ``most`` variants are split by further bits, down to a
    single variant, so every variant stays with all its fingerprints.
    """
    rows, lead_bits = distinct.count(), 6
    while lead_bits < 40 and 2 * rows * _reach(64, radius) >> lead_bits > most:
        lead_bits += 1
    dealt = _dealt(distinct.select("print", F.lit(0).cast("long").alias("lead"), F.lit(0).alias("spent")), 0, lead_bits, radius)
    groups = []
    while True:
        named = dealt.select("print", F.lit(lead_bits).alias("lead_bits"), "lead")
        more = min(SPLIT_BITS, 64 - lead_bits)
        variants = F.element_at(F.array(*(F.lit(_reach(64 - lead_bits, radius - n)) for n in range(radius + 1))), F.col("spent") + 1)
        crowded = stored(dealt.groupBy("lead").agg(F.sum(variants).alias("variants")).where(F.col("variants") > most).select("lead"))
        if not more or crowded.isEmpty():
            return reduce(DataFrame.unionByName, groups, named)
        groups.append(named.join(crowded, "lead", "left_anti"))
        dealt = stored(_dealt(dealt.join(crowded, "lead", "left_semi"), lead_bits, more, radius))
        lead_bits += more


def fingerprint_links(prints: DataFrame, column: str, max_bits: int, most: int = GROUP_VARIANTS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints of ``column``
    within ``max_bits`` bits (an even number) of each other.  At most ``most``
    variants of fingerprints are compared at a time."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side flips half of the bits")
    radius = max_bits // 2
    distinct = prints.select(F.col(column).alias("print")).where("print is not null").distinct()

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lead_bits, lead = int(key[0]), int(key[1]) & (1 << 64) - 1
        a, b = meeting(rows["print"].to_numpy(np.int64).view(np.uint64), lead, lead_bits, radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return variant_groups(distinct, radius, most).groupBy("lead_bits", "lead").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links reach.  NULL,
    empty and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows stay repeated.  A NULL ``doc_id`` is never the smallest; a
    component with no other id has a NULL ``component_id``.
    """
    prints = stored(docs.select("doc_id", simhash_column(F.col("text"), shingle).alias("print")))
    lowest = prints.groupBy("print").agg(F.min("doc_id").alias("low"))
    roots = components(fingerprint_links(prints, "print", max_bits), "a", "b")
    linked = lowest.join(roots.withColumnRenamed("node", "print"), "print")
    reached = linked.groupBy("root").agg(F.min("low").alias("component"))
    moved = linked.join(reached, "root").select("print", "component")
    alone = lowest.join(moved, "print", "left_anti").select("print", F.col("low").alias("component"))
    return prints.join(moved.unionByName(alone), "print").select(
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without its near duplicates: of each group the document with
    the smallest ``doc_id`` stays, with all its columns.  Rows that repeat an
    id are one document and go or stay together; rows without an id stay."""
    found = near_duplicates(docs.select("doc_id", "text"), shingle, max_bits)
    return docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(
        own_columns(docs)
    )
