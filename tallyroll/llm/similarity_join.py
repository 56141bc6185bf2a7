"""Joining documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

A MinHash LSH forest proposes, exact comparison decides.  Each tree gives a document a label of eight
MinHash values, a byte each.  The labels are stored in sorted order, so that those with a common
prefix lie together as the node of a trie.  Documents that nodes connect are compared by their full
shingle sets, in blocks of bounded size.  The links found show how many were missed: what one half
of the trees finds, the other half should find too.  While too many are missed, the prefixes are
shortened by a value and the wider nodes compared.  Copies are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.graph import components
from tallyroll.llm.shingles import minhashes, shingle_hashes
from tallyroll.llm.spans import mixed, text_parts
from tallyroll.llm.tables import read_table, stored, without_copies

THRESHOLD = 0.8
TARGET_RECALL = 0.999
TREES = 32
#: Values in a label: one byte each of a 64-bit number, the first in the highest byte.
LABEL = 8
#: The chance of finding a pair at the threshold with the prefixes of the first comparison.
FIRST_RECALL = 0.99

_GROUP_BYTES = 1 << 17
#: Documents and characters of one block; a task compares two blocks.
_BLOCK_DOCS = 512
_BLOCK_CHARS = 1 << 24
_COLUMNS = 1 << 12


def prefix_length(threshold: float, target: float, trees: int) -> int:
    """The longest prefix that still finds pairs at the threshold with the target probability."""
    length = LABEL
    while length > 1 and 1 - (1 - threshold**length) ** trees < target:
        length -= 1
    return length


def _signatures(docs: DataFrame, trees: int) -> DataFrame:
    """id, mark, chars, n (shingles), print1 and print2 (equal for equal shingles) and labels (one of
    each tree) of rows of id, mark and text."""
    salt = mixed(np.ones(1, np.uint64))
    factors = (mixed(np.arange(101, 101 + LABEL, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    @F.arrow_udf("struct<n:int,print1:long,print2:long,labels:array<long>>")
    def sign(texts: pa.Array) -> pa.Array:
        n, prints, labels = [np.zeros(0, np.int64)], [np.zeros((2, 0), np.uint64)], [np.zeros(0, np.int64)]
        for part in text_parts(texts, _GROUP_BYTES):
            hashes, counts = shingle_hashes([t or "" for t in part])
            ends = np.concatenate([[0], np.cumsum(counts)])
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(h)]) for h in (hashes, mixed(hashes ^ salt))]
            values = minhashes(hashes, counts, trees * LABEL).reshape(-1, trees, LABEL)
            n.append(counts)
            prints.append(np.array([s[ends[1:]] - s[ends[:-1]] for s in sums]))
            labels.append((values * factors >> np.uint32(24)).astype(np.uint8).view(">i8").astype(np.int64).ravel())
        whole, prints = np.concatenate(labels), np.concatenate(prints, axis=1).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(whole) + 1, trees), pa.int32()), pa.array(whole))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n), pa.int32()), pa.array(prints[0]), pa.array(prints[1]), lists], ["n", "print1", "print2", "labels"]
        )

    return docs.select("id", "mark", F.length("text").alias("chars"), sign("text").alias("s")).select("id", "mark", "chars", "s.*")


def _compare(threshold: float, length: int):
    """For the documents of one or two blocks: how many others each is similar to, weighted by
    their copies, and the smallest id it is connected with; also to how many of these others the
    even trees, the odd trees and both lead by prefixes of this length."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, block, copies = (table.column(c).to_numpy() for c in ("id", "block", "copies"))
        hashes, counts = shingle_hashes([t or "" for t in table.column("text").to_pylist()])
        m = len(ids)
        owner = np.repeat(np.arange(m), counts)
        order = np.lexsort((owner, hashes))
        hashes, owner = hashes[order], owner[order]
        new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])
        hashes, owner = hashes[new], owner[new]
        size = np.bincount(owner, minlength=m)
        begins = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        times = np.diff(np.append(begins, len(hashes)))
        column = np.repeat(np.cumsum(times > 1) - 1, times)
        met = np.repeat(times > 1, times)
        owner, column = owner[met], column[met]
        common = np.zeros((m, m), np.float32)
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
            low, high = np.searchsorted(column, [at, at + _COLUMNS])
            held = np.zeros((m, min(_COLUMNS, int(column[-1]) + 1 - at)), np.float32)
            held[owner[low:high], column[low:high] - at] = 1
            common += held @ held.T
        similar = common >= threshold * (size[:, None] + size - common) - 1e-4
        np.fill_diagonal(similar, False)
        if table.column("low")[0] != table.column("high")[0]:
            similar &= block[:, None] != block
        one, other = np.nonzero(similar)
        prefixes = np.stack(table.column("labels").to_numpy()) >> 8 * (LABEL - length)
        even, odd = np.zeros((2, len(one)), bool)
        for tree in range(prefixes.shape[1]):
            (odd if tree % 2 else even)[:] |= prefixes[one, tree] == prefixes[other, tree]
        root = np.arange(m)
        while True:
            least = np.minimum(root, np.where(similar, root, m).min(axis=1))
            if (least == root).all():
                break
            root = least
        by_half = {name: np.bincount(one[found], minlength=m) for name, found in (("even", even), ("odd", odd), ("both", even & odd))}
        return pa.table({"id": ids, "links": similar @ copies, "root": ids[root], **by_half})

    return compare


def _compare_nodes(texts: DataFrame, firsts: DataFrame, forest: DataFrame, threshold: float, length: int) -> DataFrame:
    """Compare the documents that prefixes of this length connect: one row per document and pair of
    blocks, as ``_compare`` returns them."""
    in_nodes = forest.select("row", "tree", F.shiftright("label", 8 * (LABEL - length)).alias("prefix"))
    nodes = in_nodes.groupBy("tree", "prefix").agg(F.min("row").alias("least"), F.max("row").alias("most")).filter("least < most")
    roots = components(in_nodes.join(nodes, ["tree", "prefix"]).filter("row > least").select("row", "least"), "row", "least")

    placed = firsts.join(roots.withColumnRenamed("id", "row"), "row")
    blocks = placed.groupBy("root").agg(
        F.greatest(F.ceil(F.count("*") / _BLOCK_DOCS), F.ceil(F.sum("chars") / _BLOCK_CHARS), F.lit(1)).cast("int").alias("blocks")
    )
    placed = placed.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
    pairs = (
        texts.join(placed, ["id", "mark"]).dropDuplicates(["id", "mark"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            F.col("row").alias("id"), "block", "copies", "labels", "text",
        )
    )
    # Of two different blocks only the pairs across count; those within have a group of their own.
    found = "id long, links long, root long, even long, odd long, both long"
    return stored(pairs.groupBy("root", "low", "high").applyInArrow(_compare(threshold, length), found), "compared")


def share_found(even: int, odd: int, both: int) -> float:
    """The share of all links that the forest finds, told from those that its halves find: a half
    misses as large a share of all links as of those of the other half."""
    return 1 - (1 - both / odd) * (1 - both / even) if even and odd else float(not (even or odd))


def _mark(text: Column) -> Column:
    """Tells the texts of one id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def join_similar(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    threshold: float = THRESHOLD, target_recall: float = TARGET_RECALL, trees: int = TREES,
) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, copy_of, mark (a hash of its text) and
    class_mark (that of the document which gives its class the id).

    n_links counts the other documents at or above the threshold; class_id is the smallest id
    that such links lead to, over any number of steps; copy_of is the smallest id with the same
    words.  A null or blank text has no words: it is alone in its class.  Ids are whole numbers.
    Every row is a document of its own, also if its id is repeated; a null id takes no part and is
    alone.  Other columns are not read.  ``trees`` is 2 or more.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), _mark(text).alias("mark"))
    signed = _signatures(texts, trees)
    signed = stored(signed.withColumn("row", F.monotonically_increasing_id()), "signatures")
    same = ["print1", "print2", "n"]
    worded = signed.filter("n > 0 and id is not null")
    # Of documents with the same words one is compared; its row number stands for all of them.
    classes = stored(worded.groupBy(*same).agg(F.min(F.struct("id", "mark")).alias("first"), F.min("row").alias("row"), F.count("*").alias("copies")), "word-classes")
    firsts = stored(worded.join(classes.select("row", "copies"), "row").select("row", "id", "mark", "chars", "copies", "labels"), "first-copies")

    forest = firsts.select("row", F.posexplode("labels").alias("tree", "label"))
    forest = stored(forest.orderBy("tree", "label", "row"), "forest")
    length = prefix_length(threshold, FIRST_RECALL, trees)
    compared = _compare_nodes(texts, firsts, forest, threshold, length)
    while length > 1 and share_found(*(n or 0 for n in compared.agg(F.sum("even"), F.sum("odd"), F.sum("both")).first())) < target_recall:
        length -= 1
        compared = _compare_nodes(texts, firsts, forest, threshold, length)
    links = compared.groupBy(F.col("id").alias("row")).agg(F.sum("links").alias("links"))
    joined = components(compared, "id", "root").withColumnRenamed("id", "row")
    linked = classes.join(joined, "row")
    least = linked.groupBy("root").agg(F.min("first").alias("class"))
    found = classes.join(links, "row", "left").join(linked.join(least, "root").select("row", "class"), "row", "left").drop("row")

    known = F.col("id").isNotNull()
    own = F.struct("id", "mark")
    first = F.coalesce("class", "first", own)
    return signed.join(found, same, "left").select(
        F.col("id").alias("doc_id"),
        F.when(known, first["id"]).alias("class_id"),
        F.when(known, F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).otherwise(0).alias("n_links"),
        F.when(known, F.coalesce("first", own)["id"]).alias("copy_of"), "mark", F.when(known, first["mark"]).alias("class_mark"),
    )


def join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies and its number of links."""
    return join_similar(read_table(spark, folder, "documents")).drop("mark", "class_mark")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with one of each class of near copies, all columns kept: the one with the
    smallest id.  Rows are judged by id and text, so a repeated id loses no text of its own."""
    first = (F.col("doc_id") == F.col("class_id")) & (F.col("mark") == F.col("class_mark"))
    linked = join_similar(docs).filter("n_links > 0").withColumn("kept", first)
    marks = stored(linked.groupBy("doc_id", "mark", "kept").agg(F.count("*").alias("rows")), "near-copies")
    gone, repeated = marks.filter("not kept"), marks.filter("kept and rows > 1")
    return without_copies(docs, _mark(F.col("text")), gone.select("doc_id", "mark"), repeated.select("doc_id", "mark"))
