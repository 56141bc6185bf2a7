"""From raw documents to packed training batches.

Each stage takes the documents that the one before kept, as rows with the columns of the
documents table, and what it returns is written to shared storage before the next one starts.
The last stage returns where each remaining document lies in the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.exact_dedup import drop_copies
from tallyroll.llm.language_id import keep_identified
from tallyroll.llm.packing import pack
from tallyroll.llm.personal_data import mask_personal_data
from tallyroll.llm.similarity_join import keep_one_of_each
from tallyroll.llm.tables import read_table, stored
from tallyroll.llm.token_files import read_tokenizer, token_counter


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that can be told."""
    return keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return keep_one_of_each(docs)


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in batches of similar length in token ids."""
    return pack(docs, token_counter(read_tokenizer())(F.col("text")))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
