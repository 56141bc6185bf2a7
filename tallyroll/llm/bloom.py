"""A blocked Bloom filter of 64-bit hashes.

Every hash falls into one block of four 64-bit words and sets one bit in each of them, so a
test touches a single cache line.  The blocks are filled by a grouped aggregate in Spark; the
filter's size is capped, hence safe to send to every executor whatever the list's length.  A
fuller filter only lets more keys through to the exact join behind it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 4
BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 21  # 64 MiB


def build_filter(keys: DataFrame, key: str, max_blocks: int = MAX_BLOCKS) -> np.ndarray:
    """The filter of a column of 64-bit hashes, as an array of blocks by words."""
    wanted = max(1, keys.count() * BITS_PER_KEY // (64 * WORDS))
    n_blocks = min(max_blocks, 1 << (wanted - 1).bit_length())
    hashed = F.col(key)
    rows = (
        keys.filter(hashed.isNotNull())
        .select(
            F.shiftrightunsigned(hashed, 6 * WORDS).bitwiseAND(F.lit(n_blocks - 1)).alias("block"),
            *(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{key}`, {6 * w}) & 63 as int))").alias(f"w{w}") for w in range(WORDS)),
        )
        .groupBy("block")
        .agg(*(F.bit_or(f"w{w}").alias(f"w{w}") for w in range(WORDS)))
        .toPandas()
    )
    blocks = np.zeros((n_blocks, WORDS), dtype=np.uint64)
    for w in range(WORDS):
        blocks[rows["block"].to_numpy(dtype=np.int64), w] = rows[f"w{w}"].to_numpy(dtype=np.int64).view(np.uint64)
    return blocks


def may_contain(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be in the filter; never False for a listed one."""
    keys = keys.astype(np.int64).view(np.uint64)
    rows = blocks[(keys >> np.uint64(6 * WORDS)) & np.uint64(len(blocks) - 1)]
    bits = (keys[:, None] >> np.arange(0, 6 * WORDS, 6, dtype=np.uint64)) & np.uint64(63)
    return ((rows >> bits) & np.uint64(1)).all(axis=1)
