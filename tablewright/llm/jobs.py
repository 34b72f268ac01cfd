"""The operators applied to a folder of tables: ``job(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import byte_bpe, token_counts
from tablewright.llm.licences import licence_lines, scan_licences
from tablewright.llm.line_dedup import repeated_lines
from tablewright.llm.mixing import mix_sources
from tablewright.llm.ngram_join import similar_documents
from tablewright.llm.paragraph_sketch import compare_versions
from tablewright.llm.sharding import shard_documents
from tablewright.llm.simhash import near_duplicates
from tablewright.llm.topk import nearest
from tablewright.llm.toxicity import score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity.  A fifth of the labels is held out, so that
    the scores can be judged on documents the model has not learned from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out())
    scored = score_toxicity(docs, labels)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, equal texts together."""
    shards = shard_documents(_table(spark, folder, "documents"), 24)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    return bpe_digests(_table(spark, folder, "documents"))


def bpe_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of encoded texts."""
    tokens = byte_bpe.read_ranks(ranks or byte_bpe.default_ranks())
    encoded = docs.select("doc_id", byte_bpe.round_trip(F.col("text"), tokens).alias("coded"))
    return encoded.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has in the 32k piece vocabulary."""
    pieces = token_counts.read_pieces(token_counts.default_pieces())
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", token_counts.token_count(F.col("text"), pieces).alias("n_tokens"))


#: How much less an unknown character scores than the worst piece, in millionths.
UNKNOWN_MILLIONTHS = 10_000_000


def stored_vocabulary_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has in the vocabulary ``unigram_pieces``.  A
    vocabulary has a fixed size, so all tasks get it whole."""
    pieces = [tuple(row) for row in _table(spark, folder, "unigram_pieces").select("piece", "score").distinct().collect()]
    count = token_counts.fewest_token_count(F.col("text"), pieces, UNKNOWN_MILLIONTHS)
    return _table(spark, folder, "documents").select("doc_id", count.alias("tokens"))


def document_licence_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of documents that grant a licence."""
    return licence_lines(_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named or quoted in each document."""
    return scan_licences(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of each document stand earlier in the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    return repeated_lines(docs).select("doc_id", lines.alias("lines"), "repeated")


def document_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each, and how
    alike they are."""
    return compare_versions(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text")).select("doc_id", "mix.*")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word n-grams are 85 percent alike."""
    found = similar_documents(_table(spark, folder, "documents"), words=4, percent=85)
    return found.withColumnRenamed("n_ngrams", "n_shingles")
