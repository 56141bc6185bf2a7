"""Mixing the sources of a corpus to target weights.

The documents of each source are laid end to end in a hashed order and cut into blocks of equal
length in words.  The points of the van der Corput sequence, mapped through the cumulative shares
of the sources, say which source each slot of the mix takes its next block from.  Every stretch of
the mix thus holds the sources close to their shares, and any slot can be computed on its own.
Sources that owe more than they hold are repeated, up to a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 4096
MAX_REPEATS = 3
#: Slots that one task ranks at a time.
RANKED_SLOTS = 65536
#: Cells of the unit interval in which the source of a point is looked up.
CELLS = 4096
_POINT_BITS = 48


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to rows of source, source_size and weight.

    All words are shared by weight.  A source gives at most ``max_repeats`` times its size; what it
    cannot give is shared among the others, again by weight.
    """
    most = F.col("source_size") * max_repeats
    by_limit = Window.orderBy(most / F.col("weight"), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Words per weight if exactly the sources before this one are at their limit.  The largest of
    # these is the level at which the limits and the shares add up.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    level = sources.withColumn("_level", left / F.sum("weight").over(onward))
    share = F.max("_level").over(everything) * F.col("weight")
    return level.withColumn("target", F.least(most.cast("double"), share)).drop("_level")


def _with_start(rows: DataFrame, part: Column, order: list[str], size: str) -> DataFrame:
    """Add ``start``, the sum of ``size`` over the earlier rows of the same source: within its part,
    and over the parts before, so that no task sorts a whole source."""
    rows = rows.withColumn("_part", part)
    parts = Window.partitionBy("source_no").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("source_no", "_part").agg(F.sum(size).alias("_size")).select(
        "source_no", "_part", F.coalesce(F.sum("_size").over(parts), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("source_no", "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0)))
        .join(before, ["source_no", "_part"])
        .withColumn("start", F.col("_before") + F.col("_within"))
        .drop("_part", "_before", "_within")
    )


def schedule(spark: SparkSession, shares: DataFrame, slots: int) -> DataFrame:
    """(slot, source_no, block): which block of which source each of the first ``slots`` slots
    takes.  ``shares`` gives each source_no its part of the unit interval, from low to high."""
    reversed_bits = F.reverse(F.lpad(F.bin("id"), _POINT_BITS, "0"))
    point = F.conv(reversed_bits, 2, 10).cast("double") / F.lit(float(1 << _POINT_BITS))
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(shares.select("source_no", "low", "high", F.explode(cells).alias("cell")), "cell")
        .where("low <= point and point < high")
        .select("slot", "source_no", F.lit(1).alias("one"))
    )
    ranked = _with_start(drawn, F.floor(F.col("slot") / RANKED_SLOTS), ["slot"], "one")
    return ranked.select("slot", "source_no", F.col("start").alias("block"))


def mix(
    sizes: DataFrame, weights: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS
) -> tuple[DataFrame, DataFrame]:
    """Mix documents, given as rows of doc_id, source and size (in words), by the ``weights`` of
    their sources (source, weight).

    Returns the placed documents (doc_id, size, source_size, target, source_no, start) and the
    pieces of the mix: slot, source_no, start (these two name a document with words), first_word,
    n_words.  In a slot, pieces follow each other by ``place``.  Each source gives its target,
    rounded down; the few blocks that the sequence has not reached by then come last.

    A null source is a source of its own.  Documents without words are placed but in no piece.
    Repeated rows are documents like any other.  Without words there is no piece at all.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = totals.join(weights.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = source_targets(known, max_repeats).withColumn("source_no", F.row_number().over(order))
    owed = F.floor("target")
    up_to = F.sum(owed).over(Window.orderBy("source_no"))
    all_owed = F.sum(owed).over(Window.partitionBy())
    sources = stored(
        numbered.select(
            "source", "source_no", "source_size", "target", owed.alias("owed"),
            F.try_divide(up_to - owed, all_owed).alias("low"), F.try_divide(up_to, all_owed).alias("high"),
        ),
        "sources",
    )
    slots = sources.agg(F.sum(F.ceil(F.col("owed") / block_words))).first()[0] or 0

    shares = sources.select(F.col("source").alias("_s"), "source_no", "source_size", "target", "owed")
    own = sizes.join(shares, F.col("source").eqNullSafe(F.col("_s"))).drop("_s", "source")
    shuffled = own.withColumn("_at", F.xxhash64("doc_id", F.lit("mix")))
    placed = stored(
        _with_start(shuffled, F.shiftrightunsigned("_at", 52), ["_at", "doc_id", "size"], "size").drop("_at"), "placed"
    )

    taken = placed.where("size > 0 and start < owed")
    last = F.floor((F.col("owed") - 1 - F.col("start")) / F.col("source_size"))
    begun = taken.withColumn("_round", F.explode(F.sequence(F.lit(0), last))).select(
        "source_no", "start", "owed", (F.col("_round") * F.col("source_size") + F.col("start")).alias("begin"), "size"
    ).withColumn("end", F.least(F.col("begin") + F.col("size"), "owed"))
    blocks = F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))
    first = F.greatest("begin", F.col("block") * block_words)
    pieces = begun.withColumn("block", F.explode(blocks)).select(
        "source_no", "block", "start", (first - F.col("block") * block_words).alias("place"),
        (first - F.col("begin")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - first).alias("n_words"),
    )
    drawn = schedule(spark, sources.where("owed > 0").select("source_no", "low", "high"), slots)
    mixed = pieces.join(drawn, ["source_no", "block"], "left").select(
        F.coalesce("slot", F.lit(slots) + F.col("block")).alias("slot"), "source_no", "place", "start", "first_word", "n_words"
    )
    return placed.drop("owed"), mixed


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, and the first slot that holds some.
    Sources weigh 1, 2, 3 and so on in turn, in order of their names."""
    docs = read_table(spark, folder, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = sizes.select("source").distinct().select("source", ((turn - 1) % 3 + 1).alias("weight"))
    placed, pieces = mix(sizes, weights)
    taken = pieces.groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    filled = placed.where("size > 0").join(taken, ["source_no", "start"], "left")
    empty = placed.where("size = 0").withColumns({"taken": F.lit(0).cast("long"), "first_slot": F.lit(None).cast("long")})
    return filled.unionByName(empty).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot"
    )
