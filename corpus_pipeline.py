"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  ``run``
writes every stage's result as Parquet under the shared checkpoint folder and
gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import byte_bpe
from tablewright.llm.frames import fresh, own_columns
from tablewright.llm.line_dedup import without_repeated_lines
from tablewright.llm.mixing import mixed
from tablewright.llm.simhash import keep_one_of_each
from tablewright.llm.toxicity import score_toxicity
from tablewright.session import new_storage_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are rather not toxic, judged by all labels there are."""
    (score,) = fresh(docs, "toxicity")
    scored = score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where(F.col(score) < 0.5).select(own_columns(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier documents have."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs, shingle=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of their sources by weight takes them."""
    return mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, n_tokens, ids, exact``: the token ids of every
    document, and whether they decode to its very text."""
    tokens = byte_bpe.read_ranks(byte_bpe.default_ranks())
    text = F.coalesce("text", F.lit(""))
    encoded = docs.select("doc_id", "source", text.alias("text"), byte_bpe.round_trip(text, tokens).alias("coded"))
    decoded = encoded.select("doc_id", "source", "text", "coded.*")
    exact = F.col("decoded") == F.col("text").cast("binary")
    return decoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    root = new_storage_root(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
