"""Lines that repeat across documents, exactly or but for a few edits.

Two lines within ``t`` edits share at least one of ``t + 1`` segments of the
shorter one, hardly shifted.  Segments are indexed with the line's length;
longer lines are probed at the few positions where a shared segment can lie.
What meets is verified by edit distance.

Templates and near copies make many lines share a segment.  For a single edit,
lines that share one are therefore matched on all their text but one character,
so the pairs to verify do not grow with the square of such a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import fresh, own_columns, stored

#: Shorter lines are compared exactly only: an edit may well change their sense.
LEAST_CHARS = 20
#: Up to so many line ids (8 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _segment(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a segment of a line of ``length``; the last
    ones are a character longer where the length does not divide evenly."""
    size, longer = F.floor(length / (edits + 1)), length % (edits + 1)
    first_longer = (edits + 1) - longer
    start = number * size + F.greatest(F.lit(0), F.lit(number) - first_longer)
    return start, size + F.when(F.lit(number) >= first_longer, 1).otherwise(0)


def _signature(line: Column, length: Column, number: int, start: Column, size: Column) -> Column:
    return F.xxhash64(length, F.lit(number), F.substring(line, (start + 1).cast("int"), size.cast("int")))


def _signatures(line: Column, edits: int) -> tuple[list[Column], list[Column]]:
    """The signatures under which a line is indexed, and those it probes."""
    length = F.char_length(line)
    indexed, probed = [], []
    for number in range(edits + 1):
        start, size = _segment(length, number, edits)
        indexed.append(_signature(line, length, number, start, size))
        for shorter in range(edits + 1):
            start, size = _segment(length - shorter, number, edits)
            after = edits - number
            for shift in range(max(-number, shorter - after), min(number, shorter + after) + 1):
                probed.append(_signature(line, length - shorter, number, start + shift, size))
    return indexed, probed


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that rows of different ``id`` have."""
    ids = rows.groupBy(key).agg(F.min("id").alias("low"), F.max("id").alias("high"))
    return ids.where("low < high").select(key)


def segment_sharers(lines: DataFrame, edits: int) -> DataFrame:
    """The ids of those ``lines`` (``id, line``) that share a segment with
    another line, so that the two may be within ``edits`` edits."""
    indexed, probed = _signatures(F.col("line"), edits)
    signatures = F.array_distinct(F.array(*indexed, *probed))
    rows = lines.where(F.char_length("line") >= LEAST_CHARS).select("id", F.explode(signatures).alias("signature"))
    return rows.join(_shared(rows, "signature"), "signature").select("id").distinct()


def _one_character_apart(lines: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of ids of ``lines`` (``id, line``) that are equal but for
    one character.

    A line is cut into about as many blocks as each has characters.  Lines that
    agree around a block are matched on the block without one character: at the
    same place for a changed character, against the whole block of the shorter
    line for an added one.
    """
    length = F.char_length("line")
    sized = lines.select("id", "line", F.explode(F.array(F.lit(0), F.lit(1))).alias("extra"))
    sized = sized.withColumn("shorter", length - F.col("extra")).withColumn("width", F.ceil(F.sqrt("shorter")).cast("int"))
    blocks = F.sequence(F.lit(0), F.col("shorter") - 1, F.col("width"))
    end = F.least(F.col("start") + F.col("width"), "shorter") + F.col("extra")
    before, after = F.substring("line", F.lit(1), F.col("start")), F.substring("line", end + 1, length)
    cut = sized.withColumn("start", F.explode(blocks)).select(
        "id",
        "extra",
        F.xxhash64("shorter", "start", before, after).alias("around"),
        F.substring("line", F.col("start") + 1, end - F.col("start")).alias("block"),
    )
    met = cut.join(_shared(cut, "around"), "around")
    size = F.char_length("block")
    without = lambda i: F.concat(F.substring("block", F.lit(1), i), F.substring("block", i + 2, size))
    places = F.sequence(F.lit(0), size - 1)
    whole = F.lit(-1)
    changed = F.transform(places, lambda i: F.xxhash64("around", i, without(i)))
    added = F.transform(places, lambda i: F.xxhash64("around", whole, without(i)))
    keys = F.when(F.col("extra") == 1, added).otherwise(F.array_append(changed, F.xxhash64("around", whole, "block")))
    keyed = met.select("id", "extra", F.explode(F.array_distinct(keys)).alias("key"))
    shorter = keyed.where("extra = 0").select(F.col("id").alias("a"), "key")
    return shorter.join(keyed.select(F.col("id").alias("b"), "key"), "key").select("a", "b")


def near_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs ``a, b`` of ids of different ``lines`` within ``edits`` edits,
    where ``b`` comes first in the corpus.  ``lines`` has ``id`` and ``first``,
    a struct that orders the lines and holds their text as ``line``."""
    long = lines.select("id", "first.line").where(F.char_length("line") >= LEAST_CHARS)
    if edits == 1:
        met = _one_character_apart(long)
    else:
        indexed, probed = _signatures(F.col("line"), edits)
        index = long.select(F.col("id").alias("a"), F.explode(F.array(*indexed)).alias("signature"))
        probes = long.select(F.col("id").alias("b"), F.explode(F.array(*probed)).alias("signature"))
        met = index.join(probes, "signature")
    met = met.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    of = lambda name: lines.select(F.col("id").alias(name), F.col("first").alias(f"of_{name}"))
    close = met.distinct().join(of("a"), "a").join(of("b"), "b").where(F.levenshtein("of_a.line", "of_b.line", edits) >= 0)
    later = F.col("of_a") > F.col("of_b")
    return close.select(F.when(later, F.col("a")).otherwise(F.col("b")).alias("a"), F.when(later, F.col("b")).otherwise(F.col("a")).alias("b"))


def repeated_lines(docs: DataFrame, edits: int = 1) -> DataFrame:
    """``docs`` with an array column ``repeated``: the numbers (from 0) of its
    lines that stand earlier in the corpus, within ``edits`` edits.  Lines of
    fewer than ``LEAST_CHARS`` characters repeat only lines equal to them, as
    an edit may well change their sense.

    Earlier means a smaller ``doc_id``, then a higher place in the text.  Blank
    lines never count, nor do NULL and empty texts.  Rows that repeat a
    document's id and text are one document.  Lines of equal 64-bit hash count
    as equal.  If ``docs`` has a column ``repeated``, the new one gets a
    trailing underscore.
    """
    repeated, key, kept = fresh(docs, "repeated", "_key", "_kept")
    document = F.xxhash64("doc_id", "text")
    lines = (
        docs.select("doc_id", document.alias("document"), F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .where(F.trim("line") != "")
        .withColumn("id", F.xxhash64("line"))
    )
    place = ["doc_id", "document", "number"]
    # the texts of lines are shuffled only where another line shares a segment
    sharers = stored(segment_sharers(lines, edits))
    if sharers.count() <= BROADCAST_IDS:
        sharers = F.broadcast(sharers)
    texts = stored(lines.join(sharers, "id", "left_semi").groupBy("id").agg(F.min(F.struct(*place, "line")).alias("first")))
    later = near_lines(texts, edits).select(F.col("a").alias("id")).distinct()
    firsts = lines.groupBy("id").agg(F.min(F.struct(*place)).alias("first")).join(later, "id", "left_anti")
    own = firsts.groupBy(F.col("first.document").alias(key)).agg(F.collect_list("first.number").alias(kept))
    numbers = F.transform(F.split("text", "\n"), lambda line, number: F.when(F.trim(line) != "", number))
    full = F.filter(numbers, lambda number: number.isNotNull())
    none = F.array().cast("array<int>")
    found = F.when(F.col("text").isNull(), none).otherwise(F.array_except(full, F.coalesce(kept, none)))
    return docs.withColumn(key, document).join(own, key, "left").withColumn(repeated, found).drop(key, kept)


def without_repeated_lines(docs: DataFrame, edits: int = 1) -> DataFrame:
    """``docs`` without the lines that stand earlier in the corpus; ``n_chars``
    follows the text, where there is such a column.

    The first copy of a line keeps it, whatever share of a later document it
    makes up.  A document of which nothing but white space is left goes as a
    whole; one that had no text to begin with stays.
    """
    (repeated,) = fresh(docs, "repeated")
    split = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col(repeated))
    shortened = F.size(repeated) > 0
    text = F.when(shortened, F.array_join(F.transform(left, lambda i: split[i]), "\n")).otherwise(F.col("text"))
    cleaned = repeated_lines(docs, edits).withColumn("text", text)
    cleaned = cleaned.where(~shortened | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        changed = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(shortened, changed).otherwise(F.col("n_chars")))
    return cleaned.select(own_columns(docs))
