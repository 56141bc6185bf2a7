"""Repeated ids, repeated queries, clashing column names and words made to share a hash."""

import os
import random

import tiktoken
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe

from tallyroll.llm import byte_bpe, exact_dedup, language_id, nearest, similarity_join
from tests.llm.rows import words

SCHEMA = "doc_id long, text string, text_mark string"


def kept(docs):
    return sorted((str(r.doc_id), r.text) for r in docs.collect())


def test_repeated_ids_lose_no_text_of_their_own(spark):
    docs = spark.createDataFrame([(5, "a", "x"), (5, "a", "y"), (7, "b", "x"), (7, "c", "x"), (9, "b", "x"), (None, "d", "x"), (None, "d", "x"), (None, "b", "x")], SCHEMA)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert kept(left) == [("5", "a"), ("7", "c"), ("9", "b"), ("None", "d")]


def test_near_copies_of_repeated_ids_are_found(spark):
    rng = random.Random(4)
    one, two, other = (words(rng, 80) for _ in range(3))
    near = lambda w: " ".join(w[:-1] + ["changed"])
    rows = [(1, " ".join(one)), (1, " ".join(two)), (2, near(one)), (3, near(two)), (4, " ".join(other)), (4, " ".join(other)), (2, " ".join(words(rng, 80)))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    found = similarity_join.join_similar(docs).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (2, 2, 0), (3, 1, 1), (4, 4, 1), (4, 4, 1)]
    left = kept(similarity_join.keep_one_of_each(docs))
    # Both classes have the id 1, yet each keeps a text.
    assert left == sorted((str(i), t) for i, t in [rows[0], rows[1], rows[4], rows[6]])


def test_the_language_stage_keeps_all_columns(spark):
    text = "the quick brown fox and the lazy dog went to the river " * 5
    docs = spark.createDataFrame([(i, text, "en", 42.0, "mine", "g") for i in range(8)], "doc_id long, text string, lang string, score double, lang_pred string, guess string")
    left = language_id.keep_identified(docs)
    assert left.columns == docs.columns
    assert {(r.score, r.lang_pred, r.guess) for r in left.collect()} == {(42.0, "mine", "g")}


def test_steps_are_rounded_down_exactly(spark):
    values = [-1e-20, -0.0, 0.0, 1e-20, 0.999 / 256, -1.0, -1.5 / 256, 1e300, -1e300, 2.0**60]
    got = nearest.whole_steps(spark.createDataFrame([(1, values)], "vec_id long, embedding array<double>")).first().point
    assert got == [-1.0, 0.0, 0.0, 0.0, 0.0, -256.0, -2.0, 256e300, -256e300, 2.0**68]


def test_a_repeated_query_asks_once(spark):
    rows = [(0, [1.0]), (0, [1.0]), *[(i, [float(9 - i)]) for i in range(1, 6)]]
    points = spark.createDataFrame(rows, "vec_id long, point array<double>")
    found = nearest.largest_products(points, F.col("vec_id") == 0, 3).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 8), (2, 2, 7), (3, 3, 6)]


def test_long_words_with_the_same_hash_keep_their_ids():
    """The two words are a Thue-Morse sequence and its opposite, which share every polynomial hash."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    signs = [bin(i).count("1") % 2 for i in range(2048)]
    texts = ["".join("ab"[s ^ flip] for s in signs) for flip in (0, 1)]
    with open(path, "rb") as f:
        ids, counts = byte_bpe._loaded(f.read())[1].encode(texts)
    assert ids.tolist() == [i for t in texts for i in known.encode(t)] and counts.sum() == len(ids)
