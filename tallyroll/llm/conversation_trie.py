"""The prefix tree of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by their turns, so those that begin alike lie side by side.  The longest
common prefix (LCP) of each one with the one before describes the whole tree: the conversations
that share a prefix of d turns are a stretch in which no LCP is below d.  A sparse table of
minima over the LCPs lets every prefix find the two ends of its stretch by binary search, each on
its own, and all figures of its subtree are differences of running sums.

The sorted order is cut into parts of bounded size.  A prefix that reaches over the edge of its
part is counted in each part and the counts are added up; only such prefixes are compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.llm.tables import stored

#: Different conversations in a part, about.
PART_ROWS = 20000
#: Ids that share this many units of the id range are joined to one text before they are hashed.
ID_STRETCH = 4096
#: Bytes that stand for a turn in the sorted order: a digest of 128 bits and the length of its text.
DIGEST, TURN = 16, 20

EMPTY = hashlib.sha256(b"").hexdigest()
DISTINCT = "key binary, members long, least long, ends string"
NODES = (
    "open boolean, node binary, parent binary, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, member_chars long, node_chars long, chars_before long, ends string"
)


def turns_key(turns: Column) -> Column:
    """The turns of a conversation as bytes that sort and compare turn by turn."""

    def one(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        # The length of the role keeps it apart from the text.
        digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
        return F.concat(digest, F.lpad(F.hex(F.length(text)), 2 * (TURN - DIGEST), "0"))

    return F.unhex(F.array_join(F.transform(turns, one), ""))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted stretches of ids of each conversation into one row with the hash of all."""
    names = ["key", "members", "least", "ends"]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.string()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    current = least = ids = None
    members = 0
    for batch in batches:
        done = []
        for key, count, low, text in zip(*(batch.column(c).to_pylist() for c in ("key", "members", "least", "ids"))):
            if ids is None or key != current:
                if ids is not None:
                    done.append((current, members, least, ids.hexdigest()))
                current, members, least, ids = key, 0, None, hashlib.sha256()
            if text:
                ids.update((text if least is None else f",{text}").encode())
            members += count
            least = low if least is None else least
        if done:
            yield table(done)
    if ids is not None:
        yield table([(current, members, least, ids.hexdigest())])


def distinct_conversations(conversations: DataFrame) -> DataFrame:
    """One row per different conversation: its key, how many there are, their smallest id, and the
    hash of all their ids.  Ids are joined in stretches first, so a conversation that millions
    share is hashed from few rows."""
    keyed = conversations.select("conv_id", turns_key(F.col("turns")).alias("key"))
    stretch = F.floor(F.col("conv_id") / ID_STRETCH)
    joined = keyed.groupBy("key", stretch.alias("stretch")).agg(
        F.count("*").alias("members"), F.min("conv_id").alias("least"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    return joined.repartition("key").sortWithinPartitions("key", F.col("stretch").asc_nulls_last()).mapInArrow(_digest_ends, DISTINCT)


class RangeMinima:
    """Sparse table over an array: for each power of two, the minimum of every stretch that long."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            half = 1 << (len(self.rows) - 1)
            self.rows.append(np.minimum(self.rows[-1][:-half], self.rows[-1][half:]))

    def _jump(self, at: np.ndarray, least: np.ndarray, back: bool) -> np.ndarray:
        at = at.copy()
        for k in reversed(range(len(self.rows))):
            row, length = self.rows[k], 1 << k
            begin = at - length if back else at
            inside = (begin >= 0) & (begin < len(row))
            good = inside & (row[np.where(inside, begin, 0)] >= least)
            at += np.where(good, -length if back else length, 0)
        return at

    def first_below(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first index from ``at`` on whose value is below ``least``; the length if none is."""
        return self._jump(at, least, back=False)

    def last_below(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last index up to ``at`` whose value is below ``least``; -1 if none is."""
        return self._jump(at + 1, least, back=True) - 1


def _shared_turns(keys: list[bytes]) -> np.ndarray:
    """Turns that each key shares with the one before it; -1 for the first."""
    turns = np.array([len(k) // TURN for k in keys], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(turns)])
    every = np.frombuffer(b"".join(keys), dtype=f"V{TURN}")
    shared = np.zeros(len(keys), dtype=np.int64)
    going = np.arange(1, len(keys))
    while len(going):
        depth = shared[going]
        going = going[(depth < turns[going]) & (depth < turns[going - 1])]
        depth = shared[going]
        going = going[every[offsets[going] + depth] == every[offsets[going - 1] + depth]]
        shared[going] += 1
    shared[:1] = -1
    return shared


def _part_nodes(table: pa.Table) -> pa.Table:
    """The prefixes of one part of the sorted conversations.  Rows with ``side`` -1 and 1 are the
    conversations just before and after the part; they are compared with, but not counted."""
    rows = table.sort_by([("side", "ascending"), ("key", "ascending")])
    side = rows["side"].to_numpy()
    keys = rows["key"].to_pylist()
    shared = _shared_turns(keys)
    own = np.flatnonzero(side == 0)
    lcp, after = shared[own], shared[own[-1] + 1] if own[-1] + 1 < len(keys) else -1
    keys = keys[own[0] : own[-1] + 1]
    column = {c: rows[c].to_pylist()[own[0] : own[-1] + 1] for c in ("members", "least", "ends")}
    members = np.array(column["members"], dtype=np.int64)
    highest = np.iinfo(np.int64).max
    least = np.array([highest if x is None else x for x in column["least"]], dtype=np.int64)
    turns = np.array([len(k) // TURN for k in keys], dtype=np.int64)

    # Code points up to each turn, one entry more than turns for each conversation.
    lengths = np.frombuffer(b"".join(keys), dtype=np.dtype([("digest", f"V{DIGEST}"), ("length", ">i4")]))["length"].astype(np.int64)
    places = np.concatenate([[0], np.cumsum(turns)])
    total = np.concatenate([[0], np.cumsum(lengths)])

    def chars(row, depth):
        return total[places[row] + np.maximum(depth, 0)] - total[places[row]]

    index = np.arange(len(keys))
    following = np.append(lcp[1:], after)
    leaf = (following < turns).astype(np.int64)
    # Turns that a conversation adds to the tree: those it does not share with the one before.
    added = chars(index, turns) - chars(index, lcp)

    # Each prefix is looked up from the first conversation of the part that has it.
    lowest = np.where(index == 0, 0, lcp + 1)
    count = turns - lowest + 1
    at = np.repeat(index, count)
    depth = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(lowest, count)
    minima = RangeMinima(lcp)
    left = np.maximum(minima.last_below(at, depth), 0)
    right = minima.first_below(at + 1, depth)
    before = lcp[left] >= depth
    reaches = before | ((right == len(keys)) & (after >= depth))

    def over(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[right] - sums[left]

    smallest = -_range_maximum(-least, left, right)
    # The first conversation of a stretch adds the prefix itself and all after it.
    own_turns = np.where(before, added[left], chars(left, turns[left]) - chars(left, depth - 1))
    node_chars = over(added) - added[left] + own_turns
    longer = (turns[left] > depth) & (lcp[left] <= depth)
    by_depth = _count_equal(lcp, left + 1, right, depth)
    ends_here = (turns[left] == depth) & ~before

    # A prefix stands in the list of its first conversation, in order of depth.
    listed = np.cumsum(count) - count - lowest
    parent_left = np.maximum(minima.last_below(at, depth - 1), 0)
    parent = np.where(depth > 0, listed[parent_left] + depth - 1, -1)
    parent_open = (parent >= 0) & reaches[parent]

    def name(row: int, length: int) -> bytes:
        return hashlib.sha256(keys[row][: length * TURN]).digest()

    def known(values: np.ndarray, where: np.ndarray) -> pa.Array:
        return pa.array(values, mask=~where | (values == highest))

    pairs = list(zip(left.tolist(), depth.tolist()))
    return pa.table(
        {
            "open": reaches,
            "node": pa.array([name(*p) if r else None for p, r in zip(pairs, reaches.tolist())], pa.binary()),
            "parent": pa.array([name(l, d - 1) if o else None for (l, d), o in zip(pairs, parent_open.tolist())], pa.binary()),
            "conv_id": known(smallest, np.ones(len(at), dtype=bool)),
            "depth": depth.astype(np.int32),
            "parent_conv_id": known(smallest[parent], (parent >= 0) & ~parent_open),
            "n_convs": over(members),
            "n_children": by_depth + longer,
            "n_leaves": over(leaf),
            "member_chars": over(members * chars(index, turns)),
            "node_chars": node_chars,
            "chars_before": chars(left, depth - 1),
            "ends": pa.array([column["ends"][l] if e else None for l, e in zip(left.tolist(), ends_here.tolist())], pa.string()),
        }
    )


def _range_maximum(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Largest value from ``left`` to before ``right``, from two overlapping powers of two."""
    table = RangeMinima(-values)
    power = np.frexp((right - left).astype(np.float64))[1] - 1
    out = np.empty(len(left), dtype=np.int64)
    for k in np.unique(power):
        here = power == k
        row = table.rows[k]
        out[here] = -np.minimum(row[left[here]], row[right[here] - (1 << int(k))])
    return out


def _count_equal(values: np.ndarray, left: np.ndarray, right: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How often ``wanted`` stands from ``left`` to before ``right``."""
    n = len(values) + 1
    places = np.sort((values + 1) * n + np.arange(len(values)))
    return np.searchsorted(places, (wanted + 1) * n + right) - np.searchsorted(places, (wanted + 1) * n + np.minimum(left, right))


def prefix_tree(conversations: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """One row per different beginning of the ``conversations`` (conv_id, turns), the empty one
    included: conv_id (the smallest that begins so), depth (turns), parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens and ends_sha256.

    ``turns`` is an array of structs with role and text; nulls in them count as empty, a null array
    as no turns.  ``saved_tokens`` counts the code points that need not be stored or computed again
    in the subtree: for each beginning in it, its last text times the conversations beyond the first.
    ``ends_sha256`` hashes the ids of the conversations that end there.  Repeated rows count as
    conversations of their own.  One without an id counts too, but has no id to be listed.  No
    conversations have no tree.  Other columns are not read.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    distinct = stored(distinct_conversations(conversations.select("conv_id", turns.alias("turns"))), "conversations")
    parts = max(1, -(-distinct.count() // part_rows))
    cut = stored(distinct.repartitionByRange(parts, "key").withColumn("part", F.spark_partition_id()), "sorted-conversations")
    in_order = Window.orderBy("part")
    edges = cut.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).select(
        "part", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")
    )
    beside = edges.select("part", F.explode(F.array(
        F.struct(F.lit(-1).alias("side"), F.col("before").alias("key")), F.struct(F.lit(1).alias("side"), F.col("after").alias("key"))
    )).alias("edge")).select("part", "edge.*").where("key is not null")
    rows = cut.withColumn("side", F.lit(0)).unionByName(beside, allowMissingColumns=True)
    found = stored(rows.groupBy("part").applyInArrow(_part_nodes, NODES), "prefixes")

    added = ["n_convs", "n_children", "n_leaves", "member_chars", "node_chars"]
    merged = stored(
        found.where("open").groupBy("node", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), F.max("chars_before").alias("chars_before"),
            F.max("ends").alias("ends"), *[F.sum(c).alias(c) for c in added],
        ),
        "shared-prefixes",
    )
    whole = found.where("not open").drop("open")
    held = ["conv_id", "depth", "parent", "chars_before", "ends", *added]
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = whole.where("parent is not null").select(*held).unionByName(merged.select(*held)).join(above, "parent", "left")
    return whole.where("parent is null").unionByName(below, allowMissingColumns=True).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("member_chars") - F.col("n_convs") * F.col("chars_before") - F.col("node_chars")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(EMPTY)).alias("ends_sha256"),
    )
