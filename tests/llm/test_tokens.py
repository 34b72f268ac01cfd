"""Token ids and counts must equal those of the tokenizer libraries."""

import hashlib
import itertools
import random
import tracemalloc

import corpus_pipeline
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tablewright.llm import byte_bpe, token_counts
from tablewright.llm.jobs import bpe_digests
from tablewright.llm.licences import licence_lines

# made up: white space of all kinds, several scripts, names of special tokens
HARD = [
    "", " ", "   ", "a  b", "x   y", "\n  x", "a \n b", "a\n \nb", "tail  ", " don't we'll\t\tgo", "<|endoftext|> <unk> ▁x",
    "日本語テキスト🎉🎉 Ünïcode", "a" * 5000, "1234567890 ½ ² Ⅷ", "a\x1cb \x1f c\x85d", "\0 \0", "é ​ x",
]


def test_ids_equal_the_library_and_decode_to_the_text():
    tokens = byte_bpe.read_ranks(byte_bpe.default_ranks())
    own = byte_bpe.Encoder(byte_bpe.model_bytes(tokens), most=8)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for text in HARD:
        ids = own(text).tolist()
        assert ids == library.encode_ordinary(text)
        assert b"".join(tokens[i] for i in ids) == text.encode()


def test_round_trip_takes_one_python_step(odd_docs):
    tokens = byte_bpe.read_ranks(byte_bpe.default_ranks())
    ids = byte_bpe.encode(F.col("text"), tokens)
    apart = odd_docs.select("doc_id", ids.alias("ids")).withColumn("decoded", byte_bpe.decode(F.col("ids"), tokens))
    once = odd_docs.select("doc_id", byte_bpe.round_trip(F.col("text"), tokens).alias("both")).select("doc_id", "both.*")
    assert sorted(map(repr, once.collect())) == sorted(map(repr, apart.collect()))
    for coded in (bpe_digests(odd_docs), corpus_pipeline.encode(odd_docs.sparkSession, odd_docs.withColumn("source", F.lit("s")), "")):
        plan = coded._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_few_texts_of_a_batch_are_strings_at_a_time():
    tokens = byte_bpe.read_ranks(byte_bpe.default_ranks())
    to_ids = byte_bpe.Encoder(byte_bpe.model_bytes(tokens))
    texts = pa.array(["some words " * 500] * 10 * byte_bpe.ROWS)
    tracemalloc.start()
    try:
        sizes = [len(part) for part in byte_bpe.coded(texts, to_ids, tokens)]
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sizes == [byte_bpe.ROWS] * 10
    assert most < texts.nbytes


def test_digests_of_odd_documents(odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    found = bpe_digests(odd_docs).collect()
    expected = sorted(hashlib.sha256((r.text or "").encode()).hexdigest() for r in rows)
    assert sorted(r.decoded_sha256 for r in found) == expected
    empty = [r for r in found if r.n_tokens == 0]
    assert len(empty) == 3 and {r.ids_sha256 for r in empty} == {hashlib.sha256(b"").hexdigest()}
    assert bpe_digests(odd_docs.limit(0)).count() == 0


def test_counts_equal_the_library():
    pieces = token_counts.read_pieces(token_counts.default_pieces())
    vocabulary = [("\0unknown", 0.0), *pieces, *((f"<0x{b:02X}>", 0.0) for b in range(256))]
    library = Tokenizer(models.Unigram(vocabulary, 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    count = token_counts.counter(pieces)
    for text in HARD:
        assert count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_ties_go_to_the_piece_that_starts_first():
    # "ab" + "c" and "a" + "bc" score alike, as do one piece and two
    count = token_counts.counter([("▁", 0.0), ("a", -1.0), ("b", -1.0), ("c", -1.0), ("ab", -2.0), ("abc", -3.0)])
    assert count("abc") == 2
    assert count("ab ab") == 4


def test_count_column_takes_odd_documents(odd_docs):
    pieces = token_counts.read_pieces(token_counts.default_pieces())
    counted = odd_docs.select("text", token_counts.token_count(F.col("text"), pieces).alias("n"))
    assert {r.n for r in counted.where("text is null or text = ''").collect()} == {0}
    assert counted.where("length(trim(text)) > 0 and n = 0").count() == 0


def test_fewest_tokens_against_all_cuts():
    scores = {"▁": -3, "a": -2, "b": -2, "ab": -4, "▁a": -5, "ba": -3, "aba": -7, "xy": -1}
    count = token_counts.fewest_counter([*scores.items(), ("a", -2)], 10)

    def by_hand(word):
        found = []
        for cuts in itertools.product([False, True], repeat=len(word) - 1):
            ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
            parts = [word[a:b] for a, b in zip([0, *ends], ends, strict=False)]
            if all(part in scores or len(part) == 1 for part in parts):
                kinds = [part in scores for part in parts]
                tokens = sum(kind or i == 0 or kinds[i - 1] for i, kind in enumerate(kinds))
                found.append((-sum(scores.get(part, min(scores.values()) - 10) for part in parts), tokens))
        return min(found)[1]

    choose = random.Random(5)
    for _ in range(300):
        words = ["".join(choose.choices("abxyé", k=choose.randint(1, 7))) for _ in range(3)]
        assert count(" \n".join(words) + "\t") == sum(by_hand("▁" + word) for word in words), words
    assert (count(None), count(""), count(" \r\n")) == (None, 0, 0)


def test_fewest_token_column_takes_odd_documents(odd_docs):
    counted = odd_docs.select("text", token_counts.fewest_token_count(F.col("text"), [("▁", -1), ("a", -5)], 10).alias("n"))
    assert all((r.text is None) == (r.n is None) and (r.n or 0) >= 0 for r in counted.collect())
    assert counted.where("n = 0").count() == 2


def test_licence_lines(spark, odd_docs):
    text = "Made up\n\n  RELEASED under the MIT license.\t\r\nSee: Released under the MIT License.\nLicensed under CC BY-NC 4.0."
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "released under the mit license")], "doc_id long, text string")
    assert sorted(map(tuple, licence_lines(docs).collect())) == [(1, 3, "MIT"), (1, 5, "CC-BY-NC-4.0")]
    assert licence_lines(odd_docs).count() == 0
