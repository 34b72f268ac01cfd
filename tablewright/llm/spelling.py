"""Group the spelling variants of a corpus's words under their common form.

Two words one edit apart share a chunk: cut one of them into two halves, and the
edit can only touch one.  So a word is looked up by its two halves among the
grams that other words have at that place or one beside it, and what meets is
verified by edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import stored

#: Words are runs of Latin letters, of the first 256 characters of Unicode.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, least_chars: int = 7, least_count: int = 2) -> DataFrame:
    """The words of all texts with A-Z in lower case: ``word, n``, where ``n``
    counts the occurrences.  Shorter and rarer words are left out; NULL and empty
    texts have none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).where(F.char_length("word") >= least_chars)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _placed(word: Column, at: Column, size: Column, place: Column, length: Column) -> Column:
    """The hash of the ``size`` characters from ``at`` on, with the place and
    length of word at which they are to meet others."""
    return F.xxhash64(F.substring(word, at + 1, size), place, length)


def _half(length: Column) -> Column:
    return F.floor(length / 2).cast("int")


def _parity(word: Column) -> Column:
    """64 bits, each set if the characters that it stands for occur an odd number
    of times.  One edit changes at most two of them."""
    bit = lambda char: F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(char) % 64)
    return F.aggregate(F.split(word, ""), F.lit(0).cast("long"), lambda bits, char: bits.bitwiseXOR(bit(char)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word, near, near_n`` of different ``words`` (``word, n``) that one
    inserted, deleted or replaced character turns into each other, each pair both
    ways round.  Words of one character are near nothing."""
    words = stored(words.select("word", "n", _parity(F.col("word")).alias("parity")))
    length, word = F.char_length("word"), F.col("word")
    half, shift = _half(length), F.col("shift")
    # in a word longer by ``shift``, the first half stays and the second one moves
    ends = F.array(
        *(_placed(word, at, half, place, length + shift) for at, place in ((F.lit(0), F.lit(0)), (length - half, length - half + shift)))
    )
    chunks = words.where(half > 0).select("*", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("shift"))
    chunks = chunks.select("word", "parity", F.explode(ends).alias("gram"))
    # the other word's grams, as long as halves of words of about its length are;
    # those that start where no half can lie would meet nothing
    size, at = F.col("size"), F.col("at")
    sizes = F.array_distinct(F.array(_half(length - 1), half, _half(length + 1)))
    grams = (
        words.select("*", F.explode(sizes).alias("size"))
        .where("size > 0")
        .select("*", F.explode(F.array_distinct(F.array(F.lit(0), length - size))).alias("at"))
        .select(word.alias("near"), F.col("n").alias("near_n"), F.col("parity").alias("near_parity"), _placed(word, at, size, at, length).alias("gram"))
    )
    alike = F.bit_count(F.col("parity").bitwiseXOR(F.col("near_parity"))) <= 2  # spares most distances
    met = chunks.join(grams, "gram").where(alike & (F.levenshtein("word", "near", 1) == 1))
    return met.select("word", "near", "near_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where following the forms ends.  Every
    round doubles the steps made, and a form is many times as frequent as its
    word, so there are few rounds."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = stored(reached.join(onward, "root", "left"))
        reached = moved.select("word", F.coalesce("onward", "root").alias("root"))
        if moved.where("onward is not null").isEmpty():
            return reached


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Find the common form of every word of ``words`` (``word, n``, one row each).

    A word's form is its most frequent near word, if that is at least ``ratio``
    times as frequent; of equally frequent ones, the first in code point order.
    Returns ``word, form, root, n, n_near, form_n``: ``root`` is the form's form
    and so on, or the word itself; ``n_near`` counts its near words.  Words
    without a form have NULL there.  NULL words are left out; an empty table
    gives an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    words = stored(words.select("word", "n").where("word is not null"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
