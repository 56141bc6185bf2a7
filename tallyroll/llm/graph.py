"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.tables import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, root) of every node with a link; root is the smallest id of its component.

    Each round links all larger neighbours of a node to its smallest one, then all smaller ones,
    until every component is a star around its root.  No node's neighbours are gathered, and the
    number of rounds grows with the logarithm of the longest chain.
    """
    stars = stored(
        links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    state = _state(stars)
    while state[0]:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(stars.select("low", "high"))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.join(least, "node").filter("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        small = large.join(lowest, "high").filter("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        stars = stored(small.union(lowest.select("high", "lowest")).distinct(), "links")
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("high").alias("id"), F.col("low").alias("root")).union(stars.select(F.col("low"), F.col("low")).distinct())
