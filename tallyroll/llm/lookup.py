"""Exact vectorised lookup of 64-bit keys in numpy arrays."""

from __future__ import annotations

import numpy as np

_MULTIPLIERS = np.random.default_rng(20240229).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) * 2 + 1


class KeyIndex:
    """Positions of distinct 64-bit keys.

    Keys are placed in layers of hashed slots; the keys that lose their slot to another one go
    to the next layer, under another hash.  Slots hold the whole key, so a lookup is exact.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, dtype=np.uint64)
        self.layers = []
        left = np.arange(len(keys))
        while len(left):
            bits = max(4, int(len(left) * 2).bit_length())
            factor = _MULTIPLIERS[len(self.layers) % len(_MULTIPLIERS)]
            shift = np.uint64(64 - bits)
            at = (keys[left] * factor) >> shift
            place = np.full(1 << bits, -1, dtype=np.int32)
            place[at] = left
            # Empty slots hold key 0 too, but no position.
            held = np.zeros(1 << bits, dtype=np.uint64)
            held[place >= 0] = keys[place[place >= 0]]
            self.layers.append((factor, shift, held, place))
            left = left[place[at] != left]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, -1 for an unknown one."""
        found = np.full(len(keys), -1, dtype=np.int32)
        todo = None
        for factor, shift, held, place in self.layers:
            wanted = keys if todo is None else keys[todo]
            at = (wanted * factor) >> shift
            hit = held[at] == wanted
            got = np.where(hit, place[at], np.int32(-1))
            if todo is None:
                found = got
                todo = np.flatnonzero(got < 0)
            else:
                found[todo] = got
                todo = todo[got < 0]
            if not len(todo):
                break
        return found
