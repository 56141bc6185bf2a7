"""Reading the feed tables of a folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyroll.sources.schemas import FEEDS


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed table (Parquet) of ``folder`` with its declared schema.

    Column pruning and filters reach the Parquet scan, so a job reading two columns of a
    wide feed reads only those two.
    """
    return spark.read.schema(FEEDS[name]).parquet(feed_path(folder, name))


class Feeds:
    """The feed tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS:
            return read_feed(self.spark, self.folder, name)
        raise AttributeError(name)
