"""Exact deduplication by deterministic naming.

Texts are cut into blocks of a fixed size.  The distinct blocks are sorted and numbered; then
adjacent numbers are paired, the distinct pairs numbered in turn, and so on, until each
document has one number.  Two documents get the same one only if their texts are identical:
names stand for contents, not for hashes of them.  Block contents are shuffled once, after the
copies within a task are merged; everything later moves numbers only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.tables import read_table, stored, without_copies

BLOCK_BYTES = 16384


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Give each row an integer of its own, in sorted order within each partition."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _same(left: DataFrame, right: DataFrame, *columns: str) -> Column:
    test = F.lit(True)
    for c in columns:
        test = test & left[c].eqNullSafe(right[c])
    return test


def _blocks(texts: DataFrame, block_bytes: int, mark) -> DataFrame:
    size = F.length("bytes")
    starts = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(block_bytes))
    return texts.select(
        "id", "mark", F.size(starts).alias("parts"),
        F.posexplode(F.transform(starts, lambda s: F.substring("bytes", s + 1, F.lit(block_bytes)))).alias("place", "block"),
    ).withColumn("hint", mark("block"))


def _name_blocks(texts: DataFrame, block_bytes: int, mark) -> DataFrame:
    """(id, mark, parts, place, name) of every block.

    Numbers are found again by a 64-bit hint of the block.  Hints that different blocks share
    are settled by comparing the blocks themselves.
    """
    blocks = _blocks(texts, block_bytes, mark)
    names = stored(_numbered(blocks.select("hint", "block").distinct(), "block").select("hint", "name"), "block-names")
    shared = stored(names.groupBy("hint").count().filter("count > 1").select("hint"), "shared-hints")
    plain = names
    exact = None
    if not shared.isEmpty():
        plain = names.join(shared, "hint", "left_anti")
        doubtful = blocks.join(shared, "hint", "left_semi")
        own = stored(_numbered(doubtful.select("block").distinct(), "block").withColumn("name", -1 - F.col("name")), "doubtful-names")
        exact = doubtful.join(own, "block").select("id", "mark", "parts", "place", "name")
    found = blocks.drop("block").join(plain, "hint").select("id", "mark", "parts", "place", "name")
    return found.unionByName(exact) if exact is not None else found


def name_texts(texts: DataFrame, block_bytes: int = BLOCK_BYTES, mark=F.xxhash64) -> DataFrame:
    """(id, mark, level, name) of each row of ``texts`` (id, mark, bytes); level and name
    together stand for the whole content."""
    named = stored(_name_blocks(texts, block_bytes, mark), "named-blocks")
    level = 0
    done = named.filter("parts = 1").select("id", "mark", F.lit(level).alias("level"), "name")
    named = named.filter("parts > 1")
    while not named.isEmpty():
        level += 1
        pairs = named.groupBy("id", "mark", "parts", F.shiftright("place", 1).alias("pair")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right"),
        )
        names = stored(_numbered(pairs.select("left", "right").distinct(), "left", "right"), "pair-names")
        named = stored(
            pairs.join(names, _same(pairs, names, "left", "right"))
            .select("id", "mark", F.shiftright(F.col("parts") + 1, 1).alias("parts"), F.col("pair").alias("place"), "name"),
            "named-pairs",
        )
        done = done.unionByName(named.filter("parts = 1").select("id", "mark", F.lit(level).alias("level"), "name"))
        named = named.filter("parts > 1")
    return done


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256 and copies (rows with
    this id and text).

    Of equal texts the row with the largest id stays.  A null text counts as empty, and empty
    texts are equal.  Rows that repeat an id and its text are copies of each other and share
    their marks; rows of one id with different texts are judged each by its own.  A null id is an id
    like any other, and the smallest.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("mark"), text.cast("binary").alias("bytes"))
    named = stored(name_texts(texts).distinct(), "text-names")
    rows = texts.groupBy("id", "mark").agg(F.count("*").alias("copies"))
    sized = rows.join(named, _same(rows, named, "id", "mark")).select(rows["id"], rows["mark"], "copies", "level", "name")
    groups = sized.groupBy("level", "name").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))
    marked = sized.join(groups, ["level", "name"])
    digests = texts.select("id", "mark", F.sha2("bytes", 256).alias("text_sha256"))
    return digests.join(marked, _same(digests, marked, "id", "mark")).select(
        digests["id"].alias("doc_id"), "keep_id", "group_size",
        digests["id"].eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "copies",
    )


def mark_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the exact copies among all documents."""
    return mark_copies(read_table(spark, folder, "documents"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, all columns kept.  Rows are judged by id and text, so a
    repeated id loses no text of its own."""
    marks = mark_copies(docs).filter("not kept or copies > 1").select("doc_id", "kept", F.col("text_sha256").alias("mark"))
    marks = stored(marks.distinct(), "copies")
    mark = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return without_copies(docs, mark, marks.filter("not kept").drop("kept"), marks.filter("kept").drop("kept"))
