"""Exact search for the largest inner products with KD-trees.

Rows are dealt evenly over shards, whatever their values, and each shard is built into a tree
of median splits whose nodes keep tight bounding boxes.  A query visits the nodes best first by
the largest inner product their box allows, and stops where that is below its k-th best score
so far; the score is carried from one shard to the next.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyroll.llm.tables import read_table, stored

SHARD_ROWS = 8192
LEAF_ROWS = 256
BLOCK_QUERIES = 128
#: Shards that one task searches for one block of queries.
TASK_SHARDS = 64

_PACKED = "dims int, bucket int, ids binary, kind string, points binary"


def _smallest(points: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest type that holds them."""
    top = np.abs(points).max(initial=0)
    return points.astype("<i2" if top < 1 << 15 else "<i4" if top < 1 << 31 else "<f8")


def _split(points: np.ndarray, rows: np.ndarray, first: int, nodes: list) -> np.ndarray:
    """Add the tree over ``rows`` to ``nodes`` (first row, last + 1, left, right, low, high), its
    root last, and return the rows in the order of its leaves."""
    own = points[rows]
    low, high = own.min(axis=0), own.max(axis=0)
    if len(rows) <= LEAF_ROWS:
        nodes.append((first, first + len(rows), -1, -1, low, high))
        return rows
    half = len(rows) // 2
    order = np.argpartition(own[:, (high - low).argmax()], half)
    left = _split(points, rows[order[:half]], first, nodes)
    at_left = len(nodes) - 1
    right = _split(points, rows[order[half:]], first + half, nodes)
    nodes.append((first, first + len(rows), at_left, len(nodes) - 1, low, high))
    return np.concatenate([left, right])


def _build(group: pd.DataFrame) -> pd.DataFrame:
    points = np.vstack(group["point"].to_numpy())
    nodes: list = []
    order = _split(points, np.arange(len(points)), 0, nodes)
    links = np.array([n[:4] for n in nodes], "<i4")
    boxes = _smallest(np.array([np.concatenate(n[4:]) for n in nodes]))
    packed = _smallest(points[order])
    return pd.DataFrame({
        "dims": group["dims"].iloc[:1], "bucket": group["bucket"].iloc[:1], "ids": group["id"].to_numpy("<i8")[order].tobytes(),
        "kind": packed.dtype.str, "points": packed.tobytes(), "links": links.tobytes(), "box_kind": boxes.dtype.str, "boxes": boxes.tobytes(),
    })


def _pack(group: pd.DataFrame) -> pd.DataFrame:
    packed = _smallest(np.vstack(group["point"].to_numpy()))
    return pd.DataFrame({
        "dims": group["dims"].iloc[:1], "bucket": group["bucket"].iloc[:1], "ids": group["id"].to_numpy("<i8").tobytes(),
        "kind": packed.dtype.str, "points": packed.tobytes(),
    })


def _numbers(*arrays: np.ndarray) -> list[np.ndarray]:
    """As floats where their inner products are exact, else as Python's integers."""
    top = 1.0
    for a in arrays[:2]:
        top *= float(np.abs(a.astype(np.float64)).max(initial=1))
    if top * arrays[0].shape[1] < 1 << 53:
        return [a.astype(np.float64) for a in arrays]
    return [np.array([[int(x) for x in row] for row in a], object).reshape(a.shape) for a in arrays]


def _search_tree(k: int, queries: np.ndarray, query_ids: np.ndarray, best: list, links, boxes, ids, points) -> None:
    """Improve ``best``, a list of (score, -id) for each query with the worst first."""
    dims = queries.shape[1]
    queries, points, boxes = _numbers(queries, points, boxes)
    bounds = np.maximum(queries, 0) @ boxes[:, dims:].T + np.minimum(queries, 0) @ boxes[:, :dims].T
    root = len(links) - 1
    for q, found in enumerate(best):
        todo = [(-bounds[q, root], root)]
        while todo:
            bound, node = heapq.heappop(todo)
            if len(found) == k and -bound < found[0][0]:
                break
            first, last, left, right = links[node]
            if left >= 0:
                for child in (left, right):
                    heapq.heappush(todo, (-bounds[q, child], int(child)))
                continue
            scores = points[first:last] @ queries[q]
            others = ids[first:last] != query_ids[q]
            near = np.flatnonzero(others & (scores >= found[0][0]) if len(found) == k else others)
            for i in near[np.lexsort((ids[first:last][near], -scores[near]))][:k]:
                entry = (int(scores[i]), -int(ids[first + i]))
                if len(found) < k:
                    heapq.heappush(found, entry)
                else:
                    heapq.heappushpop(found, entry)


def largest_products(points: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` rows with the largest inner product with each
    query but its own id; ties go to the smaller id.

    ``points`` has vec_id (long) and point (an array of whole numbers as doubles).  Only rows of
    equal length meet.  Of repeated rows each is found, but asks only once.  Scores beyond a long are cut to its range.
    """
    rows = stored(points.select(F.col("vec_id").alias("id"), "point", F.size("point").alias("dims"), is_query.alias("is_query")), "points")
    n_shards = max(1, -(-rows.count() // SHARD_ROWS))
    n_blocks = max(1, -(-rows.filter("is_query").count() // BLOCK_QUERIES))
    dealt = lambda n: F.pmod(F.xxhash64("id", "point"), F.lit(n)).cast("int")
    trees = stored(
        rows.withColumn("bucket", dealt(n_shards)).groupBy("dims", "bucket").applyInPandas(_build, f"{_PACKED}, links binary, box_kind string, boxes binary"),
        "kd-trees",
    )
    blocks = rows.filter("is_query").dropDuplicates(["id", "point"]).withColumn("bucket", dealt(n_blocks)).groupBy("dims", "bucket").applyInPandas(_pack, _PACKED)
    asked = blocks.select(
        "dims", F.col("bucket").alias("block"), F.col("ids").alias("query_ids"), F.col("kind").alias("query_kind"), F.col("points").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("bucket"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, best = None, [], []

        def result() -> pa.RecordBatch:
            rows = [(int(q), -i, max(-(1 << 63), min(s, (1 << 63) - 1))) for q, found in zip(ids, best) for s, i in found]
            return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["query_id", "vec_id", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                key, dims = (row["dims"], row["block"], row["part"]), row["dims"]
                if key != at:
                    if at is not None:
                        yield result()
                    at, ids = key, np.frombuffer(row["query_ids"], "<i8")
                    best = [[] for _ in ids]
                _search_tree(
                    k, np.frombuffer(row["queries"], row["query_kind"]).reshape(-1, dims), ids, best,
                    np.frombuffer(row["links"], "<i4").reshape(-1, 4), np.frombuffer(row["boxes"], row["box_kind"]).reshape(-1, 2 * dims),
                    np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["points"], row["kind"]).reshape(-1, dims),
                )
        if at is not None:
            yield result()

    met = asked.join(trees, ["dims", "bucket"]).withColumn("part", F.floor(F.col("bucket") / TASK_SHARDS).cast("int"))
    key = ["dims", "block", "part"]
    found = met.repartition(*key).sortWithinPartitions(*key, "bucket").mapInArrow(search, "query_id long, vec_id long, score long")
    # A few rows for each query and part.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_steps(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """vec_id and point: each component as a number of steps of 1/``steps``, rounded down.  Null
    or empty vectors and those with a null or non-finite component are left out."""
    double = F.col("embedding").cast("array<double>")
    finite = F.forall("point", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Doubles from 2 ** 52 on are whole, and may be too large for the integers that floor gives.
    scaled = F.transform("point", lambda x: F.when(F.abs(x * float(steps)) < 2.0**52, F.floor(x * float(steps)).cast("double")).otherwise(x * float(steps)))
    return vectors.select("vec_id", double.alias("point")).filter(F.col("point").isNotNull() & (F.size("point") > 0)).filter(finite).select("vec_id", scaled.alias("point"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows to every fiftieth embedding."""
    return largest_products(whole_steps(read_table(spark, folder, "embeddings")), F.col("vec_id") % 50 == 0, 5)
