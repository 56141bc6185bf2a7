"""Packing documents of similar length into batches of a token budget.

The lengths of all documents form one histogram.  Dynamic programming over it finds the bucket
boundaries that leave the least padding when each document is padded to its bucket's longest;
within a bucket, documents in order of length fill batches up to the budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyroll.llm.tables import read_table, stored
from tallyroll.llm.token_files import read_tokenizer, token_counter

BUCKETS = 16
BATCH_TOKENS = 65536


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper lengths of at most ``buckets`` buckets with the least padding in total.

    ``lengths`` ascend.  The best start of a bucket never moves back as its end moves on, so each
    layer is solved by halving: the middle end first, then both sides within its start.
    """
    n = len(lengths)
    if not n:
        return []
    rows = np.concatenate([[0.0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0.0], np.cumsum(counts * lengths.astype(np.float64))])
    padding = lambda start, end: lengths[end - 1] * (rows[end] - rows[start]) - (tokens[end] - tokens[start])
    cost = np.concatenate([[0.0], padding(0, np.arange(1, n + 1))])
    starts = [np.zeros(n + 1, np.int64)]
    for _ in range(min(buckets, n) - 1):
        new, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        new[0] = 0.0
        spans = [(1, n, 0, n - 1)]
        while spans:
            low, high, first, last = spans.pop()
            if low > high:
                continue
            end = (low + high) // 2
            options = np.arange(first, min(last, end - 1) + 1)
            total = cost[options] + padding(options, end)
            best = int(total.argmin())
            new[end], start[end] = total[best], options[best]
            spans += [(low, end - 1, first, start[end]), (end + 1, high, start[end], last)]
        cost = new
        starts.append(start)
    bounds, end = [], n
    for start in reversed(starts):
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = int(start[end])
    return bounds[::-1]


def pack(docs: DataFrame, length: Column, id_column: str = "doc_id", buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per document: its id, n_tokens, padded_to, batch (its number within the bucket
    padded_to) and place in the batch.

    A batch holds as many documents as fit the budget when padded, and at least one, so a
    document longer than the budget is a batch of its own; only a bucket's last batch may be
    smaller.  A null length counts as 0.  Repeated rows are packed each.
    """
    sized = stored(docs.select(F.col(id_column), F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens")), "lengths")
    # One row for each length that occurs: at most the root of twice the corpus's tokens.
    histogram = sized.groupBy("n_tokens").count().toPandas().sort_values("n_tokens")
    bounds = best_boundaries(histogram["n_tokens"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64), buckets)
    if not bounds:
        return sized.select(id_column, "n_tokens", *(F.lit(None).cast("long").alias(c) for c in ("padded_to", "batch", "place")))
    all_bounds = F.array(*(F.lit(b).cast("long") for b in bounds))
    padded = F.element_at(F.filter(all_bounds, lambda b: b >= F.col("n_tokens")), 1)
    # Number the rows in order of length: within tasks first, then by what earlier tasks hold.
    ordered = stored(
        sized.repartitionByRange("n_tokens", id_column).sortWithinPartitions("n_tokens", id_column)
        .withColumn("at", F.monotonically_increasing_id()).withColumn("padded_to", padded),
        "in-order-of-length",
    )
    part = F.shiftright("at", 33)
    held = ordered.groupBy("padded_to", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("padded_to").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select("padded_to", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    fits = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("padded_to", F.lit(1))))
    return (
        ordered.withColumn("part", part)
        .join(offsets, ["padded_to", "part"])
        .withColumn("number", F.col("at") + F.col("shift"))
        .select(id_column, "n_tokens", "padded_to", F.floor(F.col("number") / fits).alias("batch"), (F.col("number") % fits).alias("place"))
    )


def word_tokens(text: Column) -> Column:
    """Words and punctuation marks of a text."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def pack_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents by their number of token ids."""
    return pack(read_table(spark, folder, "documents"), token_counter(read_tokenizer(tokenizer_dir))(F.col("text")))
