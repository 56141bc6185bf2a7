"""Canonical, length-limited Huffman codes over numpy arrays of symbols."""

from __future__ import annotations

import numpy as np

#: Symbols between two checkpoints.
RUN = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits of each symbol in an optimal prefix code of at most ``limit`` bits; 0 for a symbol
    that never occurs.  (Package-merge: in each round the cheapest items are paired.)"""
    lengths = np.zeros(len(counts), np.uint8)
    symbols = np.argsort(counts, kind="stable")
    symbols = symbols[counts[symbols] > 0]
    n = len(symbols)
    if n < 2:
        lengths[symbols] = 1
        return lengths
    if n > 1 << limit:
        raise ValueError(f"{n} symbols do not fit codes of {limit} bits")
    leaves = counts[symbols].astype(np.float64)
    packages, levels = leaves[:0], []
    for _ in range(limit):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < n)
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken, bits = 2 * n - 2, np.zeros(n, np.uint8)
    for is_leaf in reversed(levels):
        k = int(is_leaf[:taken].sum())
        bits[:k] += 1
        taken = 2 * (taken - k)
    lengths[symbols] = bits
    return lengths


class Codebook:
    """The code fixed by the symbols' lengths: shorter codes first, then smaller symbols."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.width = max(1, int(self.lengths.max(initial=0)))
        symbols = np.flatnonzero(self.lengths)
        symbols = symbols[np.argsort(self.lengths[symbols], kind="stable")]
        shares = np.int64(1) << (self.width - self.lengths[symbols])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[symbols] = (np.cumsum(shares) - shares) >> (self.width - self.lengths[symbols])
        # What the next ``width`` bits begin with.
        self.symbol_at = np.zeros(1 << self.width, np.int32)
        self.symbol_at[: shares.sum()] = np.repeat(symbols, shares)
        self.length_at = self.lengths[self.symbol_at]

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed bits, and the bit offset of every run of symbols."""
        if not len(symbols):
            return b"", np.zeros(0, np.int64)
        lengths = self.lengths[symbols]
        ends = np.cumsum(lengths)
        offsets = ends - lengths
        word, room = offsets >> 6, 64 - (offsets & 63) - lengths
        codes = self.codes[symbols]
        packed = np.zeros(int(ends[-1] >> 6) + 2, np.uint64)
        begins = np.flatnonzero(np.diff(word, prepend=-1))
        kept = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64), codes >> np.maximum(-room, 0).astype(np.uint64))
        packed[word[begins]] = np.bitwise_or.reduceat(kept, begins)
        over = np.flatnonzero(room < 0)
        packed[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        return packed[: int(ends[-1] + 63 >> 6)].astype(">u8").tobytes(), offsets[::RUN]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """``n`` symbols; all runs advance together, one symbol of each at a time."""
        spare = RUN * self.width // 64 + 2
        packed = np.concatenate([np.frombuffer(bits, ">u8").astype(np.uint64), np.zeros(spare, np.uint64)])
        at = checkpoints.astype(np.int64)
        found = np.empty((RUN, len(at)), np.int32)
        one, rest, top = np.uint64(1), np.uint64(63), np.uint64(64 - self.width)
        for i in range(RUN):
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            window = (packed[word] << shift) | ((packed[word + 1] >> one) >> (rest - shift))
            ahead = window >> top
            found[i] = self.symbol_at[ahead]
            at = at + self.length_at[ahead]
        return found.T.reshape(-1)[:n]
