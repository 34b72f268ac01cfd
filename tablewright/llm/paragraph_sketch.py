"""Fingerprints of documents that tell how much two versions differ.

A fingerprint is an invertible Bloom lookup table of paragraph digests.  The
tables of two versions are subtracted; what both hold cancels out, and peeling
recovers the digests that only one has.  Where a table is too small for the
difference, larger ones are tried.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.frames import stored

#: A paragraph ends at a line break; longer ones are digested in pieces of so many characters.
PIECE_CHARS = 200
#: Every digest lies in one cell of each of so many rows of cells.
TABLES = 3
#: Cells a row in a fingerprint.
CELLS = 8
#: How often each row of cells is peeled.
PEELS = 5


def digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs."""
    pieces = F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{PIECE_CHARS}}}"), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(piece)))


def _cell(digest: Column, table: int, cells: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(table), F.lit(seed)), cells)


def fingerprint(found: Column) -> Column:
    """The table of ``found`` digests as text: their number, then each cell's
    count and the exclusive or of its digests, in hexadecimal."""

    def cell(table: int, number: int) -> Column:
        held = F.filter(found, lambda d: _cell(d, table, F.lit(CELLS), 0) == number)
        return F.concat(F.hex(F.size(held)), F.lit("."), F.hex(F.aggregate(held, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d))))

    cells = [cell(table, number) for table in range(TABLES) for number in range(CELLS)]
    return F.concat_ws("-", F.size(found).cast("string"), *cells)


def peel(pairs: DataFrame, cells: Column, seed: int) -> DataFrame:
    """``pair, differing, stuck`` for pairs ``pair, left, right`` of digest
    arrays: how many digests were recovered from the difference of their
    tables of ``cells`` cells a row, and how many cells could not be peeled."""
    check = lambda digest: F.xxhash64(digest, F.lit("check"))
    signed = F.concat(
        F.transform("left", lambda d: F.struct(d.alias("digest"), F.lit(1).alias("sign"))),
        F.transform("right", lambda d: F.struct(d.alias("digest"), F.lit(-1).alias("sign"))),
    )
    # one shuffle of the arrays; all sums below stay within their partitions
    rows = pairs.withColumn("cells", cells).repartition("pair").select("pair", "cells", F.explode(signed).alias("of"))
    entry = lambda table, cell, n, digest, mark: F.struct(
        F.lit(table).alias("table"), cell.cast("long").alias("cell"), n.cast("long").alias("n"), digest.alias("digest"), mark.alias("mark")
    )

    def summed(rows: DataFrame, entries: Column) -> DataFrame:
        sums = (
            rows.select("pair", "cells", F.explode(entries).alias("e"))
            .groupBy("pair", "cells", "e.table", "e.cell")
            .agg(F.sum("e.n").alias("n"), F.bit_xor("e.digest").alias("digest"), F.bit_xor("e.mark").alias("mark"))
        )
        return sums.where("table < 0 or n <> 0 or digest <> 0")

    digest = F.col("of.digest")
    table = summed(
        rows,
        F.array(*(entry(t, _cell(digest, t, F.col("cells"), seed), F.col("of.sign"), digest, check(digest)) for t in range(TABLES))),
    )
    digest, mark, n = F.col("digest"), F.col("mark"), F.col("n")
    for turn in range(PEELS * TABLES):
        own = turn % TABLES  # a digest lies in one cell of this row, so none is recovered twice
        alone = (F.col("table") == own) & (F.abs(n) == 1) & (mark == check(digest))
        taken = [entry(t, _cell(digest, t, F.col("cells"), seed), -n, digest, mark) for t in range(TABLES) if t != own]
        found = entry(-1, F.lit(0), F.lit(1), digest, mark)
        same = F.struct("table", "cell", "n", "digest", "mark")
        table = summed(table, F.when(alone, F.array(found, *taken)).otherwise(F.array(same)))
    return table.groupBy("pair").agg(
        F.sum(F.when(F.col("table") < 0, n).otherwise(0)).alias("differing"), F.count_if(F.col("table") >= 0).alias("stuck")
    )


def likeness(pairs: DataFrame) -> DataFrame:
    """``pair, likeness`` for pairs ``pair, left, right`` of digest arrays:
    shared digests among all, from 0 to 1; two empty texts are alike.

    Fingerprint-sized tables come first, then tables made for the sizes of
    both sides, then twice that with other hashes.  The few that still resist
    are compared digest by digest.
    """
    both = F.size("left") + F.size("right")
    pending = pairs.where("left <> right")
    found = [pairs.where("left = right").select("pair", F.lit(0).cast("long").alias("differing"))]
    for seed, cells in enumerate([F.lit(CELLS), F.ceil(both * 0.7) + 4, F.ceil(both * 1.4) + 8]):
        peeled = stored(peel(pending, cells, seed))
        solved = peeled.where("stuck = 0").select("pair", "differing")
        found.append(solved)
        pending = pending.join(solved, "pair", "left_anti")
        if peeled.where("stuck > 0").isEmpty():
            break
    plain = F.size(F.array_except("left", "right")) + F.size(F.array_except("right", "left"))
    found.append(pending.select("pair", plain.cast("long").alias("differing")))
    differing = reduce(DataFrame.unionByName, found)
    shared = (both - F.col("differing")) / 2
    measure = F.when(both == 0, 1.0).otherwise(shared / (both - shared))
    return pairs.join(differing, "pair").select("pair", measure.cast("double").alias("likeness"))


def previous_ids(ids: DataFrame) -> DataFrame:
    """``doc_id, next_id`` for distinct ``doc_id``: the next smaller id, and
    for the smallest the greatest.  Only the ends of the id ranges that the
    rows are dealt into meet in one place."""
    dealt = stored(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    ends = dealt.groupBy("part").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    everything = Window.orderBy("low").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lag("high").over(Window.orderBy("low")), F.max("high").over(everything))
    own = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return dealt.join(ends.select("part", before.alias("before")), "part").select("doc_id", F.coalesce(own, "before").alias("next_id"))


def _third() -> Column:
    return F.floor(F.char_length("text") / 3).cast("int")


def beside_next(texts: DataFrame) -> DataFrame:
    """``doc_id, text`` with a column ``next``: the ``digests`` of the next
    document, in falling order of ``doc_id``, and its ``start``, as long as the
    longest third of the id's texts.  NULL for rows without an id.

    The texts are dealt by id once, for those that ask and those that answer.
    """
    known = texts.where("doc_id is not null")
    thirds = known.groupBy("doc_id").agg(F.max(_third()).alias("chars"))
    asked = previous_ids(thirds.select("doc_id")).join(thirds, "doc_id")
    asked = asked.select(F.col("doc_id").alias("asks"), F.col("next_id").alias("doc_id"), "chars")
    start = F.substring("text", F.lit(1), F.col("chars")).alias("start")
    answers = known.join(asked, "doc_id").select("asks", F.struct(start, digests(F.col("text")).alias("digests")).alias("next"))
    answers = answers.groupBy(F.col("asks").alias("doc_id")).agg(F.min("next").alias("next"))
    return known.join(answers, "doc_id", "left").unionByName(texts.where("doc_id is null"), allowMissingColumns=True)


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it.

    The edit replaces the last third of the characters by the first as many
    of the next document, in falling order of ``doc_id``, the first one after
    the last.  Returns ``doc_id, n_chars, edited, fingerprint,
    edited_fingerprint, near_edited, near_next``; the last two compare the
    fingerprint to the edited version's and to the next document's.

    NULL texts count as empty.  Rows without an id have no next document.
    Where an id repeats, the next document is the one with the smallest text
    beginning, and each row is compared by itself.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chars, third = F.char_length("text"), _third()
    start = F.coalesce(F.substring("next.start", F.lit(1), third), F.lit(""))
    edited = F.concat(F.substring("text", F.lit(1), chars - third), start)
    none = F.array().cast("array<bigint>")
    versions = (
        beside_next(texts)
        .withColumn("edited", edited)
        .select(
            "doc_id",
            F.xxhash64("doc_id", "text").alias("pair"),
            chars.cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            digests(F.col("text")).alias("own"),
            digests(F.col("edited")).alias("changed"),
            F.coalesce("next.digests", none).alias("other"),
        )
    )
    versions = stored(versions)
    compared = F.explode(F.array(*(F.struct(F.lit(name).alias("to"), F.col(name).alias("right")) for name in ("changed", "other"))))
    pairs = versions.dropDuplicates(["pair"]).select("pair", F.col("own").alias("left"), compared.alias("other"))
    alike = likeness(pairs.select(F.struct("pair", "other.to").alias("pair"), "left", "other.right"))
    near = lambda name: F.max(F.when(F.col("pair.to") == name, F.col("likeness")))
    both = alike.groupBy("pair.pair").agg(near("changed").alias("near_edited"), near("other").alias("near_next"))
    return (
        versions.join(both, "pair")
        .select(
            "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
            fingerprint(F.col("changed")).alias("edited_fingerprint"), "near_edited", "near_next",
        )
    )
