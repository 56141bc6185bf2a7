"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.bloom import build_filter, may_contain
from tallyroll.plans.workspace import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tallyroll-llm/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to shared storage and read it back: what follows neither recomputes it
    nor depends on the executors that did."""
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def spare_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until ``frame`` has no such column."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def may_be_among(marks: DataFrame):
    """A column function: whether a value may be one in the column mark of ``marks``; never false
    for one that is."""
    blocks = build_filter(marks.select(F.xxhash64("mark").alias("key")).distinct(), "key")

    @F.arrow_udf("boolean")
    def test(keys: pa.Array) -> pa.Array:
        return pa.array(may_contain(blocks, keys.to_numpy(zero_copy_only=False)))

    return lambda value: test(F.xxhash64(value))


def without_copies(docs: DataFrame, mark: Column, gone: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``gone`` names, and with one row of each that ``repeated``
    names.  Both have doc_id and mark, which together tell the texts of one id apart.

    Only rows whose mark may be named are joined, so the other texts are not shuffled.
    """
    name = spare_name(docs, "text_mark")
    marked = docs.withColumn(name, mark)
    may_be_named = may_be_among(gone.select("mark").union(repeated.select("mark")))(F.col(name))
    others, marked = marked.filter(~may_be_named).select(*docs.columns), marked.filter(may_be_named)

    def named(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        keys = keys.select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"))
        return rows.join(keys, rows["doc_id"].eqNullSafe(keys["_id"]) & (rows[name] == keys["_mark"]), how)

    if repeated.isEmpty():
        return others.unionByName(named(marked, gone, "left_anti").select(*docs.columns))
    left = named(marked, gone.unionByName(repeated), "left_anti")
    once = named(marked, repeated, "left_semi").dropDuplicates(["doc_id", name])
    return others.unionByName(left.unionByName(once).select(*docs.columns))
