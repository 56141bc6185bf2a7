"""Hashed word shingles of many texts at once, and their MinHash signatures."""

from __future__ import annotations

import numpy as np

from tallyroll.llm.spans import mixed, span_hashes

WORDS = 5

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(b"\t\n\v\f\r ")] = True
_random = np.random.default_rng(20011)
_PLACE = _random.integers(1, 1 << 63, WORDS, dtype=np.uint64) * 2 + 1
_FACTORS = _random.integers(1, 1 << 31, 1024, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_CHUNK = 2048


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every five words in a row, text after text, and how many each text has.  Words
    are what white space separates; one to four words are a single shingle."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    sizes = np.array([len(r) + 1 for r in raw])
    first = np.searchsorted(starts, np.concatenate([[1], 1 + np.cumsum(sizes)]))
    counts = np.diff(first)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    words = np.concatenate([span_hashes(data, starts, ends), np.zeros(WORDS, np.uint64)])
    n = len(starts)
    text_end = np.repeat(first[1:], counts)
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    for j in range(WORDS):
        total += np.where(at + j < text_end, words[j : j + n], np.uint64(0)) * _PLACE[j]
    begins = np.zeros(n, bool)
    begins[first[:-1][counts > 0]] = True
    return mixed(total[begins | (at + WORDS <= text_end)]), np.where(counts > 0, np.maximum(counts - WORDS + 1, 1), 0)


def minhashes(hashes: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """For each text the least value of its shingles under each of ``n`` hash functions."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    factors = _FACTORS[:n, None]
    least = np.full((len(counts), n), np.iinfo(np.uint32).max, np.uint32)
    end = 0
    for i, count in enumerate(counts.tolist()):
        begin, end = end, end + count
        for at in range(begin, end, _CHUNK):
            np.minimum(least[i], (factors * short[at : min(at + _CHUNK, end)]).min(axis=1), out=least[i])
    return least
