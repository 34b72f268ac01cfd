"""Held-out accuracy on made-up documents with an invented insult stem."""

from pyspark.sql import functions as F

from tablewright.llm.toxicity import features, score_toxicity
from tests.llm.conftest import prose


def test_held_out_documents_are_judged_right(spark, odd_docs):
    def text(n):  # every fourth document holds made-up insults with one stem
        return prose(n) + (f" you zorky{n % 5} zorkling{n % 7} zorko! " if n % 4 == 0 else " ") + prose(n + 500)

    docs = spark.createDataFrame([(n, text(n), 0) for n in range(400)], "doc_id long, text string, toxicity int")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scored = score_toxicity(docs, labels.where("doc_id < 280"))
    assert scored.columns == ["doc_id", "text", "toxicity", "toxicity_"]
    held = scored.where("doc_id >= 280").collect()
    assert sum((r.toxicity_ >= 0.5) == (r.doc_id % 4 == 0) for r in held) >= 0.97 * len(held)

    odd = score_toxicity(odd_docs, labels).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.toxicity <= 1 for r in odd)


def test_one_kind_of_label_or_none_gives_a_constant(spark, odd_docs):
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    assert {r.toxicity for r in score_toxicity(odd_docs, labels).collect()} == {0.0}
    assert {r.toxicity for r in score_toxicity(odd_docs, labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(odd_docs.limit(0), labels).count() == 0


def test_features_of_a_known_text():
    weight = {w: 0.0 for w in "you are a and so loud".split()} | {"fool": 2.0}
    weights, hits, *_, marks, _, _ = features("You FOOL! and so loud", weight)
    assert (weights, hits, marks) == (2.0 / 5, 1 / 5, 1 / 21)
    assert features(None, weight) == features("", weight)
