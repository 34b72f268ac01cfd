"""All stages of the corpus pipeline on odd documents."""

import corpus_pipeline
from pyspark.sql import functions as F
from tests.llm.conftest import prose

from tablewright.llm.line_dedup import repeated_lines
from tablewright.session import new_storage_root


def test_every_stage_takes_odd_documents(spark, odd_docs):
    folder = new_storage_root(spark, "test")
    # made-up labels, texts and one insult, for a model to learn from
    more = [(100 + n, prose(n) + (" you stupid idiot" if n % 2 else ""), "s1") for n in range(60)]
    docs = odd_docs.select("doc_id", "text", "source").unionByName(spark.createDataFrame(more, "doc_id long, text string, source string"))
    docs = docs.select("*", F.char_length("text").alias("n_chars"), F.lit(1).alias("a.b"), F.lit("x").alias("mix"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(100 + n, n % 2) for n in range(60)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == ["doc_id", "source", "n_tokens", "ids", "exact"]
    rows = got.collect()
    assert rows and all(r.exact and r.n_tokens == len(r.ids) for r in rows)
    kept = {r.doc_id for r in rows if r.doc_id and r.doc_id >= 100}
    assert kept and all(doc_id % 2 == 0 for doc_id in kept), "toxic documents stayed or all clean ones went"


def test_a_document_of_very_many_lines(spark):
    lines = [f"line number {n} of a made-up text" for n in range(100_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([*lines[::2], "", "last words"]))], "doc_id long, text string")
    got = {r.doc_id: r.repeated for r in repeated_lines(docs, edits=0).collect()}
    assert got[1] == [] and sorted(got[2]) == list(range(50_000))
