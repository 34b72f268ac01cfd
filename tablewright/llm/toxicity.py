"""Score texts for toxicity with boosted trees over a few dense features.

The lexicon is learned: words and word beginnings that are far more frequent in
toxic documents.  Labelled documents are split in three; a document's lexicon
features come from the other two parts, so the trees see them as they will be
on new texts.  Isotonic regression on one part turns scores into probabilities.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import fresh, own_columns, stored
from tablewright.llm.remembered import Remembered

#: Labelled documents that the model is fitted on, at most.
FIT_DOCUMENTS = 10_000
#: Entries of the lexicon, at most: the most telling ones.
LEXICON_SIZE = 5_000
#: Lengths of the word beginnings that may enter the lexicon.
STEMS = (3, 4, 5, 6)
#: How many times more frequent a term must be in toxic documents.
TELLING = 8.0
PARTS = 3

#: Words for the person spoken to, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen euch ihr tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros".split()
)
FEATURES = (
    "weight a word",
    "hits a word",
    "different hits",
    "greatest weight",
    "hits near a second person",
    "second person a word",
    "capital letters",
    "words in capitals",
    "exclamation and question marks",
    "other punctuation",
    "obfuscated words",
)
_WORDS = re.compile(r"[^\W_]+")
_SHOUTED = re.compile(r"[A-Z]{3,}")
_OBFUSCATED = re.compile(r"(?<=[^\W\d_])[@$*#!0-9]+(?=[^\W\d_])")
_CAPITALS, _MARKS = string.ascii_uppercase.encode(), b"!?"
_PUNCTUATION = bytes(set(string.punctuation.encode()) - set(_MARKS))


def terms(word: str) -> list[str]:
    """What the lexicon may know a word by: its beginnings, and itself."""
    return [word[:n] for n in STEMS if len(word) >= n] + [word + "."]


def features(text: str | None, weight: dict[str, float]) -> list[float]:
    """The values of FEATURES; ``weight`` gives each word's lexicon weight."""
    text = text or ""
    words = _WORDS.findall(text.lower())
    count, chars = max(1, len(words)), max(1, len(text))
    weights = np.fromiter(map(weight.__getitem__, words), float, len(words))
    hits = np.nonzero(weights)[0]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, at - 3) : at + 4]) for at in hits.tolist())
    data = text.encode("utf-8", "replace")
    capitals, marks, punctuation = (len(data) - len(data.translate(None, kind)) for kind in (_CAPITALS, _MARKS, _PUNCTUATION))
    shouted = len(_SHOUTED.findall(text))
    return [
        float(weights.sum()) / count,
        len(hits) / count,
        float(len({words[at] for at in hits.tolist()})),
        float(weights.max(initial=0)),
        near / count,
        sum(map(SECOND_PERSON.__contains__, words)) / count,
        capitals / chars,
        shouted / count,
        marks / chars,
        punctuation / chars,
        sum(1 for _ in _OBFUSCATED.finditer(text)) / count,
    ]


def feature_column(text: Column, part: Column, lexicons: list[dict[str, float]]) -> Column:
    """FEATURES as an array, with the lexicon that ``part`` names."""

    @F.pandas_udf("array<double>")
    def dense(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        weights = [
            Remembered(lambda word, known=known: max(known.get(term, 0.0) for term in terms(word))) for known in lexicons
        ]
        for texts, parts in batches:
            yield pd.Series([features(t, weights[p]) for t, p in zip(texts, parts, strict=True)], dtype=object)

    return dense(text, part)


def term_counts(sample: DataFrame) -> DataFrame:
    """``term, seen``: the number of documents with the term, by part of the
    sample and label (clean ones first)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, list[int]] = {}
        table = lambda: pd.DataFrame({"term": list(seen), "seen": list(seen.values())})
        for batch in batches:
            for text, part, toxic in zip(batch["text"], batch["part"], batch["toxic"], strict=True):
                for term in {t for word in set(_WORDS.findall((text or "").lower())) for t in terms(word)}:
                    seen.setdefault(term, [0] * (2 * PARTS))[2 * part + toxic] += 1
                if len(seen) > 300_000:
                    yield table()
                    seen.clear()
        if seen:
            yield table()

    counts = sample.select("text", "part", "toxic").mapInPandas(count, "term string, seen array<long>")
    return counts.groupBy("term").agg(F.array(*(F.sum(F.col("seen")[i]) for i in range(2 * PARTS))).alias("seen"))


def learn_lexicons(sample: DataFrame) -> list[dict[str, float]]:
    """A lexicon without each part of the sample, and last one of all parts."""
    sizes = {(r[0], r[1]): r[2] for r in sample.groupBy("part", "toxic").count().collect()}
    toxic = sum(n for (_, label), n in sizes.items() if label)
    often = max(3, toxic // 100)
    seen = [F.col("seen")[i] for i in range(2 * PARTS)]
    in_toxic, in_clean = sum(seen[1::2], F.lit(0)), sum(seen[::2], F.lit(0))
    clean = sum(sizes.values()) - toxic
    ratio = (in_toxic + 0.5) / (toxic + 1) / ((in_clean + 0.5) / (clean + 1))
    telling = term_counts(sample).where((in_toxic >= often) & (ratio >= TELLING))
    rows = telling.orderBy((ratio * in_toxic).desc(), "term").limit(LEXICON_SIZE).collect()
    lexicons = []
    for left_out in [*range(PARTS), None]:
        used = [part for part in range(PARTS) if part != left_out]
        all_toxic, all_clean = (sum(sizes.get((p, label), 0) for p in used) for label in (1, 0))
        lexicon = {}
        for term, counts in rows:
            with_toxic, with_clean = (sum(counts[2 * p + label] for p in used) for label in (1, 0))
            ratio = (with_toxic + 0.5) / (all_toxic + 1) / ((with_clean + 0.5) / (all_clean + 1))
            if with_toxic >= 2 and ratio >= TELLING:
                lexicon[term] = math.log(ratio)
        lexicons.append(lexicon)
    return lexicons


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1.

    ``labels`` has ``doc_id, toxic``; the model is fitted on at most
    ``fit_documents`` labelled documents, chosen by a hash of their id.  The
    score depends on the text alone; NULL counts as an empty text.  Without
    labels of both kinds every text gets the share of toxic labels (0 without
    any).  If ``docs`` has a column ``toxicity``, the new one gets a trailing
    underscore.
    """
    score, dense, vector, votes, odds, guess, raw = fresh(
        docs, "toxicity", "_dense", "_vector", "_votes", "_odds", "_guess", "_raw"
    )
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(fit_documents)
    )
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int")
    # the sample is bounded by fit_documents
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", part.alias("part")))
    kinds = sample.groupBy("toxic").count().collect()
    if len(kinds) < 2:
        return docs.withColumn(score, F.lit(float(kinds[0][0]) if kinds else 0.0))
    lexicons = learn_lexicons(sample)

    measured = feature_column(F.col("text"), F.col("part"), lexicons)
    fitted = stored(sample.select(array_to_vector(measured).alias(vector), F.col("toxic").cast("double").alias("toxic"), "part").coalesce(4))
    trees = GBTClassifier(featuresCol=vector, labelCol="toxic", predictionCol=guess, maxDepth=3, maxIter=15, stepSize=0.3, seed=1)
    trees = trees.setProbabilityCol(odds).setRawPredictionCol(votes)
    used_to_fit = fitted.where("part > 0")
    held_back = fitted.where("part = 0")
    if used_to_fit.select("toxic").distinct().count() < 2 or held_back.select("toxic").distinct().count() < 2:
        used_to_fit = held_back = fitted
    model = trees.fit(used_to_fit)
    chance = vector_to_array(odds)[1]
    calibrated = IsotonicRegression(featuresCol=raw, labelCol="toxic", predictionCol=score).fit(
        model.transform(held_back).withColumn(raw, chance)
    )
    scored = docs.withColumn(dense, feature_column(F.col("text"), F.lit(PARTS), lexicons))
    scored = model.transform(scored.withColumn(vector, array_to_vector(dense))).withColumn(raw, chance)
    return calibrated.transform(scored).select(*own_columns(docs), score)
