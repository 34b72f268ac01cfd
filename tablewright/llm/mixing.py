"""Mix the sources of a corpus to target weights, by the word.

Every document gets a hash-random key.  Within a source, documents are taken
in key order until the source's budget is spent; the document at the cut gives
only as many words as are left.  A budget beyond the source's own size takes
whole epochs of it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.frames import WORD, fresh, own_columns, stored

#: The plan of up to so many sources is broadcast; with more, documents are
#: shuffled by source.
BROADCAST_SOURCES = 100_000


def budgets(sizes: DataFrame, weights: list[int], most: float) -> DataFrame:
    """``group, source_size, target`` from ``group, source, source_size``.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``most`` times its source's size;
    what is above is shared out again by weight.  The level that all uncapped
    sources reach is the highest that any choice of capped sources gives.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    capped = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("cap") / F.col("weight"), "group").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - earlier("cap")) / (F.sum("weight").over(everything) - earlier("weight"))
    return (
        capped.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("group", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: list[int] = (1, 2, 3), most: float = 3.0, seed: int = 7) -> DataFrame:
    """``docs`` with a struct column ``mix``: ``size, source_size, target,
    taken``, all in words.

    ``taken`` counts repeats: 2.5 times the size means two whole copies and
    half of a third.  Sums of ``taken`` equal each source's target, rounded
    down.  NULL and blank texts have size 0.  Rows that are equal in id and
    text share a cut evenly.  The same rows give the same mix in any order.
    If ``docs`` has a column ``mix``, the new one gets a trailing underscore.
    """
    (mix,) = fresh(docs, "mix")
    group = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    part = F.shiftright("key", 52)
    sizes = stored(docs.select("source", group.alias("group"), size.alias("size"), key.alias("key")))

    parts = sizes.groupBy("group", "source", part.alias("part")).agg(F.sum("size").alias("words"))
    per_source = parts.groupBy("group", "source").agg(F.sum("words").alias("source_size"))
    plan = (
        budgets(per_source, list(weights), most)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.floor(F.col("target") - F.col("epochs") * F.col("source_size")))
    )

    def cut(rows: DataFrame, order: str) -> DataFrame:
        """The row of each group in which ``rest`` runs out, and what is left for it."""
        before = Window.partitionBy("group").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("rest") - F.coalesce(F.sum("words").over(before), F.lit(0))
        return rows.withColumn("left", left).where("left >= 0 and left < words")

    at = cut(parts.join(plan.select("group", "rest"), "group"), "part").select("group", "part", F.col("left").alias("rest"))
    inside = sizes.withColumn("part", part).join(at, ["group", "part"])
    keys = inside.groupBy("group", "key", "rest").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    share = F.floor(F.col("left") / F.col("rows"))
    cuts = cut(keys, "key").select("group", F.col("key").alias("cut"), share.alias("share"))
    plan = stored(plan.join(cuts, "group", "left"))

    name, of = fresh(docs, "_group", "_plan")
    plan = plan.select(F.col("group").alias(name), F.struct("*").alias(of))
    partly = F.when(key < F.col(of)["cut"], size).when(key == F.col(of)["cut"], F.col(of)["share"]).otherwise(0)
    words = F.struct(
        size.alias("size"),
        F.col(of)["source_size"].alias("source_size"),
        F.col(of)["target"].alias("target"),
        (F.col(of)["epochs"] * size + partly).cast("long").alias("taken"),
    )
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    return docs.withColumn(name, group).join(plan, name).withColumn(mix, words).drop(name, of)


def mixed(docs: DataFrame, weights: list[int] = (1, 2, 3), most: float = 3.0, seed: int = 7) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``: each document as
    often as the mix takes it, the one at a source's cut shortened after its
    last taken word (``n_chars`` follows, where there is such a column)."""
    (mix, copy) = fresh(docs, "mix", "copy")
    taken, size = F.col(f"{mix}.taken"), F.col(f"{mix}.size")
    left = F.least(size, taken - (F.col(copy) - 1) * size).cast("int")
    # white space stays with the word after it, so joining gives the text back
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(left < size, F.array_join(F.slice(pieces, F.lit(1), left), "")).otherwise(F.col("text"))
    copies = (
        mix_sources(docs, weights, most, seed)
        .where(taken > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.ceil(taken / size).cast("int"))))
        .withColumn("text", text)
    )
    if "n_chars" in docs.columns:
        copies = copies.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return copies.select(own_columns(docs))
