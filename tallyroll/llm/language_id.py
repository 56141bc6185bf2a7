"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts holds how often each byte followed each context of up
to three bytes.  A text's code length under a language is the sum over its bytes: the byte's
cost in the longest known context, or the cost of escaping from it plus the cost in the next
shorter one.  The counts come from a bounded sample of labelled documents and are then frozen;
the language with the shortest code is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.lookup import KeyIndex
from tallyroll.llm.spans import grouped, text_parts
from tallyroll.llm.tables import read_table, spare_name

#: Longest context, in bytes.
ORDER = 3
#: Labelled documents that each language's statistics come from, about.
SAMPLE_DOCS = 400
UNDETERMINED = "und"

_GROUP_BYTES = 1 << 20
#: Bytes that are scored at once: each takes some hundred bytes of memory meanwhile.
_SCORED_BYTES = 1 << 17
_LEAD = b"\n" * ORDER


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the ORDER bytes before it, as one integer each, and where
    each text begins among them."""
    raw = [_LEAD + t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint64)
    grams = reduce(lambda held, i: held << np.uint64(8) | data[i : len(data) - ORDER + i], range(ORDER + 1), np.uint64(0))
    sizes = np.array([len(r) for r in raw])
    begins = np.cumsum(sizes) - sizes
    inside = np.ones(len(data), bool)
    for i in range(ORDER):
        inside[begins + i] = False
    return grams[inside[ORDER:]], begins - ORDER * np.arange(len(raw))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, texts = np.array(batch.column("lang").to_pylist()), batch.column("text").to_pylist()
        for lang in sorted(set(langs.tolist())):
            own = [texts[i] for i in np.flatnonzero(langs == lang)]
            for first, last in grouped([len(t) for t in own], _GROUP_BYTES):
                grams, counts = np.unique(_grams(own[first:last])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts, pa.int64())], ["lang", "gram", "count"]
                )


class ContextTrees:
    """Code lengths in bits under every language, from the counts of grams of ORDER + 1 bytes."""

    def __init__(self, langs: list[str], lang: np.ndarray, gram: np.ndarray, count: np.ndarray):
        self.langs = langs
        self.levels = []
        below = lambda grams: np.full((len(grams), len(langs)), 8, np.float32)
        for order in range(ORDER + 1):
            grams, at = np.unique(gram & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
            counts = np.zeros((len(grams), len(langs)))
            np.add.at(counts, (at, lang), count)
            contexts, of = np.unique(grams >> np.uint64(8), return_inverse=True)
            total, kinds = (np.zeros((len(contexts), len(langs))) for _ in range(2))
            np.add.at(total, of, counts)
            np.add.at(kinds, of, counts > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0).astype(np.float32)
                seen = np.log2((total + kinds)[of] / counts)
            costs = np.where(counts > 0, seen, escape[of] + below(grams)).astype(np.float32)
            self.levels.append((KeyIndex(grams), costs, KeyIndex(contexts), np.vstack([escape, np.zeros((1, len(langs)), np.float32)])))
            below = lambda grams, order=order: self._bits(grams, order)

    def _bits(self, grams: np.ndarray, order: int) -> np.ndarray:
        if order < 0:
            return np.full((len(grams), len(self.langs)), 8, np.float32)
        grams = grams & np.uint64((1 << 8 * (order + 1)) - 1)
        index, costs, contexts, escapes = self.levels[order]
        at = index.find(grams)
        bits = costs[at]
        new = np.flatnonzero(at < 0)
        if len(new):
            bits[new] = escapes[contexts.find(grams[new] >> np.uint64(8))] + self._bits(grams[new], order - 1)
        return bits

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits of each text under each language."""
        lengths = np.zeros((len(texts), len(self.langs)))
        for first, last in grouped([len(t) for t in texts], _SCORED_BYTES):
            grams, begins = _grams(texts[first:last])
            for at in range(0, len(grams), _SCORED_BYTES):
                bits = self._bits(grams[at : at + _SCORED_BYTES], ORDER)
                total = np.vstack([np.zeros((1, bits.shape[1])), np.cumsum(bits, axis=0, dtype=np.float64)])
                cuts = np.clip(np.append(begins, len(grams)) - at, 0, len(bits))
                lengths[first:last] += np.diff(total[cuts], axis=0)
        return lengths


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn_languages(labelled: DataFrame, id_column: str = "doc_id", sample_docs: int = SAMPLE_DOCS) -> ContextTrees:
    """Context trees from rows with text and lang.  Of each language about ``sample_docs``
    documents are taken, by a hash of their ids, with their whole texts."""
    usable = labelled.filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
    totals = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    langs = sorted(totals)
    if not langs:
        return ContextTrees([], *(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64)))
    share = F.create_map(*(F.lit(x) for lang in langs for x in (lang, min(1.0, sample_docs / totals[lang]))))
    draw = F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(1 << 20)) / float(1 << 20)
    sample = usable.filter(draw < share[F.col("lang")]).select("lang", "text")
    counts = sample.mapInArrow(_count_grams, "lang string, gram long, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count")).toPandas()
    place = {lang: i for i, lang in enumerate(langs)}
    return ContextTrees(langs, counts["lang"].map(place).to_numpy(np.int64), counts["gram"].to_numpy(np.int64).view(np.uint64), counts["count"].to_numpy())


def identify(docs: DataFrame, trees: ContextTrees, lang_column: str = "lang_pred", score_column: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its score added, from the column text alone.

    The score is the predicted language's share of probability, given equal ones before reading.
    A null text, or one without a letter, is ``und`` with score 0, as is everything if no
    language was learned.  Of equally short codes the first language in order wins.
    """
    kept = trees

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [kept.code_lengths([t or "" for t in part]) for part in text_parts(texts)]
        lengths = np.concatenate([np.zeros((0, len(kept.langs))), *parts])
        best = lengths.argmin(axis=1)
        score = 1 / np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array([kept.langs[i] for i in best], pa.string()), pa.array(score)], ["lang", "score"])

    if not trees.langs:
        return docs.withColumns({lang_column: F.lit(UNDETERMINED), score_column: F.lit(0.0)})
    known = has_letter(F.col("text"))
    guess = predict(F.col("text"))
    held = spare_name(docs, "guess")
    guessed = docs.withColumn(held, guess)
    return guessed.withColumns({
        lang_column: F.when(known, F.col(held)["lang"]).otherwise(UNDETERMINED),
        score_column: F.when(known, F.col(held)["score"]).otherwise(0.0),
    }).drop(held)


def is_held_out(id_column: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their ids, never used for learning."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with what the documents not held out teach."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", is_held_out())
    trees = learn_languages(docs.filter(~F.col("held_out")))
    return identify(docs.select("doc_id", "text", "held_out"), trees).select("doc_id", "held_out", "lang_pred", "score")


#: Below this share of probability no language is told from the others.
LEAST_SCORE = 0.5


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told from their text, with the columns they came
    with; the labelled ones among them teach the languages."""
    trees = learn_languages(docs)
    lang, score = spare_name(docs, "lang_pred"), spare_name(docs, "score")
    guessed = identify(docs, trees, lang, score)
    return guessed.filter((F.col(lang) != UNDETERMINED) & (F.col(score) >= LEAST_SCORE)).select(*docs.columns)
