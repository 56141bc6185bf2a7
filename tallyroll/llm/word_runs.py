"""Periodic runs of words: stretches in which a passage follows itself again and again.

A run of period q that starts at word s means that the text from s and the text from s + q agree
over all but the last q words of the run.  So all runs can be read off the suffixes of a text:
suffixes are united into classes by decreasing length of their common prefix (LCP), as Kruskal's
method takes edges, and each class keeps its positions in order.  When two classes meet at length L,
positions that become neighbours at a distance of at most L begin a run, and no run is missed.

Only suffixes whose first words occur twice in a text can begin one, so ordinary text is left after
one sort.  Texts are worked on in groups of bounded size; a longer one is a group of its own.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least words of a run.
LEAST_WORDS = 12
#: Words worked on at a time, if no single text has more.
GROUP_WORDS = 1 << 18

RESULT = "struct<runs:array<struct<start:int,length:int,period:int>>,kept:array<string>>"


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def _first_ranks(words: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Rank of the ``width`` words from each position, among all texts; 0 past the end.  Stretches
    of different texts, or cut off by an end, are never alike."""
    n = len(words)
    ends = np.searchsorted(text, text, side="right")
    names = _dense(text * (int(words.max()) + 1) + words) + 1
    ranks, length = names, 1
    while length < width:
        step = min(length, width - length)
        follower = np.zeros(n, dtype=np.int64)
        inside = np.arange(n) + step < ends
        follower[inside] = ranks[np.flatnonzero(inside) + step]
        ranks = _dense(ranks * (int(ranks.max()) + 1) + follower) + 1
        length += step
    return ranks


def _sorted_suffixes(ranks: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, list]:
    """Positions whose first ``width`` words occur twice, sorted by suffix; whether each one shares
    those words with the position before; and the ranks by 1, 2, 4 ... times ``width`` words."""
    n = len(ranks)
    order = np.argsort(ranks, kind="stable")
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order] = np.searchsorted(ranks[order], ranks[order]) + 1
    rank[n] = 0
    levels = [(width, rank.copy())]
    sizes = np.bincount(rank[:n])
    suspects = np.flatnonzero(sizes[rank[:n]] > 1)
    group = rank[suspects]
    open_at, length = suspects, width
    while len(open_at):
        after = open_at + length
        after = np.where(after < ends[open_at], after, n)
        key = rank[open_at] * (n + 1) + rank[after]
        by_key = np.argsort(key, kind="stable")
        open_at, key = open_at[by_key], key[by_key]
        old = rank[open_at]
        # A group's new ranks count on from its old one, so they stay below the next group's.
        new = old + np.searchsorted(key, key) - np.searchsorted(old, old)
        rank = rank.copy()
        rank[open_at] = new
        length *= 2
        levels.append((length, rank))
        alone = np.bincount(new, minlength=1)[new] == 1
        open_at = open_at[~alone]
    by_suffix = np.argsort(rank[suspects], kind="stable")
    suspects, group = suspects[by_suffix], group[by_suffix]
    same = np.zeros(len(suspects), dtype=bool)
    same[1:] = group[1:] == group[:-1]
    return suspects, same, levels


def _common(a: np.ndarray, b: np.ndarray, levels: list, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, pair by pair."""
    n = len(words)
    shared = np.zeros(len(a), dtype=np.int64)
    steps = [(length, rank) for length, rank in reversed(levels)] + [(1, None)] * (levels[0][0] - 1)
    for length, rank in steps:
        i, j = a + shared, b + shared
        inside = (i < ends[a]) & (j < ends[b])
        i, j = np.where(inside, i, n - 1), np.where(inside, j, n - 1)
        alike = inside & ((words[i] == words[j]) if rank is None else (rank[i] == rank[j]))
        shared += alike * length
    return shared


def _seeds(suspects: np.ndarray, pairs: np.ndarray, shared: np.ndarray) -> list[tuple[int, int, int]]:
    """(position, distance, LCP) of positions that become neighbours within their LCP."""
    classes: list = [[p] for p in suspects.tolist()]
    parent = list(range(len(classes)))
    found = []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    order = np.argsort(-shared, kind="stable")
    for k, length in zip(pairs[order].tolist(), shared[order].tolist()):
        large, small = root(k - 1), root(k)
        if len(classes[large]) < len(classes[small]):
            large, small = small, large
        parent[small] = large
        held, moved = classes[large], classes[small]
        classes[small] = None
        for p in moved:
            insort(held, p)
        for p in moved:
            at = bisect_left(held, p)
            if at and p - held[at - 1] <= length:
                found.append((held[at - 1], p - held[at - 1], length))
            if at + 1 < len(held) and held[at + 1] - p <= length:
                found.append((p, held[at + 1] - p, length))
    return found


def find_runs(words: np.ndarray, text: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` are numbered words of one or more texts laid end to end, ``text`` the number of each
    word's text, ascending.  A run is a stretch with smallest period q, at least max(least, 2 q)
    words long, that no neighbouring word of its text continues.
    """
    none = np.zeros((0, 3), dtype=np.int64)
    # The two suffixes that show a run agree on at least half of its words.
    width = max(1, (least + 1) // 2)
    if len(words) < least:
        return none
    ends = np.searchsorted(text, text, side="right")
    begins = np.searchsorted(text, text, side="left")
    suspects, same, levels = _sorted_suffixes(_first_ranks(words, text, width), ends, width)
    pairs = np.flatnonzero(same)
    if not len(pairs):
        return none
    shared = _common(suspects[pairs - 1], suspects[pairs], levels, words, ends)
    seeds = np.array(_seeds(suspects, pairs, shared), dtype=np.int64).reshape(-1, 3)
    start, period, length = seeds[:, 0], seeds[:, 1], seeds[:, 1] + seeds[:, 2]
    # Neighbours that share more than the length at which classes met were found before.
    end = start + length
    stops = (end >= ends[start]) | (words[np.minimum(end, len(words) - 1)] != words[end - period])
    opens = (start == begins[start]) | (words[np.maximum(start - 1, 0)] != words[start + period - 1])
    runs = np.column_stack([start, period, length])[stops & opens & (length >= least)]
    return np.unique(runs, axis=0)[:, [0, 2, 1]] if len(runs) else none


def _repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """Marks the words that a run contains after its first period."""
    depth = np.zeros(n + 1, dtype=np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(depth[:n]) > 0


def _groups(sizes: np.ndarray):
    """Consecutive texts with at most GROUP_WORDS words, or one longer text."""
    first = total = 0
    for i, size in enumerate(sizes.tolist()):
        if i > first and total + size > GROUP_WORDS:
            yield first, i
            first, total = i, 0
        total += size
    if len(sizes) > first:
        yield first, len(sizes)


def periodic_runs(words: Column, least: int = LEAST_WORDS) -> Column:
    """From an array of words: ``runs`` (start, length, period; by start, then period) and ``kept``,
    the words without those that a run repeats.

    A null array counts as empty.  A null word is a word like any other.
    """

    @F.arrow_udf(RESULT)
    def search(column: pa.Array) -> pa.Array:
        offsets = column.offsets.to_numpy().astype(np.int64)
        values = column.values.slice(offsets[0], offsets[-1] - offsets[0])
        offsets = offsets - offsets[0]
        sizes = np.diff(offsets)
        text = np.repeat(np.arange(len(sizes)), sizes)
        numbers = values.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False).astype(np.int64)
        found, dropped = [], np.zeros(len(numbers), dtype=bool)
        for first, last in _groups(sizes):
            a, b = offsets[first], offsets[last]
            runs = find_runs(numbers[a:b], text[a:b], least)
            dropped[a:b] = _repeated_words(runs, b - a)
            found.append(runs + [a, 0, 0])
        runs = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
        of_run = np.searchsorted(offsets, runs[:, 0], side="right") - 1
        runs[:, 0] -= offsets[of_run]
        fields = [pa.array(runs[:, c].astype(np.int32)) for c in range(3)]
        bounds = np.searchsorted(of_run, np.arange(len(sizes) + 1)).astype(np.int32)
        kept_before = np.concatenate([[0], np.cumsum(~dropped)])[offsets].astype(np.int32)
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                pa.ListArray.from_arrays(pa.array(kept_before), values.filter(pa.array(~dropped))),
            ],
            ["runs", "kept"],
        )

    return search(F.coalesce(words, F.array().cast("array<string>")))


def collapse_runs(docs: DataFrame, words: str = "words", into: str = "collapsed", least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with one further column ``into``: the result of ``periodic_runs`` on ``words``.  All
    other columns stay; one that has the name ``into`` already is refused."""
    if into in docs.columns:
        raise ValueError(f"the documents have a column {into} already")
    return docs.withColumn(into, periodic_runs(F.col(words), least))
