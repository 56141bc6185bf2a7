"""Encoding texts piece by piece, each distinct piece once.

Tokenizers cut a text into pieces (words, numbers, punctuation) and encode each on its own, so
the ids of a text are those of its pieces in a row.  Texts within Latin-1, one byte a
character, are cut by character classes with numpy; others by the tokenizer's own pattern.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallyroll.llm.spans import gathered, grouped, span_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)

#: Unicode classes of the Latin-1 characters.
CLASS_OF = np.zeros(256, np.uint8)
for _c in range(256):
    if chr(_c).isalpha():
        CLASS_OF[_c] = LETTER
    elif chr(_c).isnumeric():
        CLASS_OF[_c] = NUMBER
    elif chr(_c).isspace():
        CLASS_OF[_c] = SPACE

#: Control characters on whose class pattern libraries disagree, and all beyond Latin-1.
_NOT_PLAIN = re.compile("[^\t\n\r\x20-\x7e\xa1-\xff]")

GROUP_CHARS = 1 << 21
#: Bytes of the longest piece that a hash stands for.
LONGEST_HASHED = 32
MAX_PIECES = 800_000


def endings(data: np.ndarray, quotes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the apostrophes that begin an English ending ('s, 't, 're, 've, 'm, 'll, 'd)
    within their own text, and the length of each ending."""
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    one, two = padded[quotes + 1], padded[quotes + 2]
    is_pair = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    lengths = np.where(np.isin(one, np.frombuffer(b"stmd", np.uint8)), 2, np.where(is_pair, 3, 0))
    text_ends = np.append(begins, len(data))[np.searchsorted(begins, quotes, side="right")]
    kept = (lengths > 0) & (quotes + lengths <= text_ends)
    return quotes[kept], lengths[kept]


class PieceEncoder:
    """Ids of texts from those of their pieces.

    ``cut`` gives the starts and ends of the pieces in Latin-1 bytes that hold several texts
    (with the start of each), ``cut_any`` the pieces of any one text as strings, and
    ``encode`` the ids of new pieces: all in a row, and how many each has.  Texts that hold one
    of ``marks`` also go to ``cut_any``.  The pieces seen are remembered, up to about ``most_pieces``.
    """

    def __init__(self, cut: Callable, cut_any: Callable, encode: Callable, marks: tuple[str, ...] = (), most_pieces: int = MAX_PIECES):
        self.cut, self.cut_any, self.encode_pieces, self.marks, self.most_pieces = cut, cut_any, encode, marks, most_pieces
        self.forget()

    def forget(self) -> None:
        self.count = 0
        self.texts: dict[str, int] = {}
        self.long: dict[bytes, int] = {}
        # Hashes of pieces in order, and the place of each: far smaller than a dictionary.
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.int32)
        self.used = 0
        self.starts = np.zeros(1 << 14, np.int64)
        self.lengths = np.zeros(1 << 14, np.int64)

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """Encode new pieces and return their places."""
        ids, lengths = self.encode_pieces(pieces)
        first, last, end = self.count, self.count + len(pieces), self.used + len(ids)
        while end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while last > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        self.ids[self.used : end] = ids
        self.lengths[first:last] = lengths
        self.starts[first:last] = self.used + np.cumsum(lengths) - lengths
        self.used, self.count = end, last
        return np.arange(first, last)

    def _places_of_hashes(self, hashes: np.ndarray, pieces_at: Callable) -> np.ndarray:
        """The places of pieces by their distinct hashes; ``pieces_at`` gives the pieces of some."""
        near = np.searchsorted(self.hashes, hashes)
        known = near < len(self.hashes)
        known[known] = self.hashes[near[known]] == hashes[known]
        new = np.flatnonzero(~known)
        if len(new):
            new = new[np.argsort(hashes[new])]
            places = self._learn(pieces_at(new))
            self.hashes = np.insert(self.hashes, near[new], hashes[new])
            self.places = np.insert(self.places, near[new], places)
            near = np.searchsorted(self.hashes, hashes)
        return self.places[near]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of each text's ids."""
        flat, counts = [], np.zeros(len(texts), np.int64)
        for first, last in grouped([len(t) for t in texts], GROUP_CHARS):
            if self.count > self.most_pieces:
                self.forget()
            part = texts[first:last]
            plain = [self._is_plain(text) for text in part]
            if not all(plain):
                for i, text in enumerate(part):
                    one, counts[first + i : first + i + 1] = self._plain([text]) if plain[i] else self._any(text)
                    flat.append(one)
            else:
                some, counts[first:last] = self._plain(part)
                flat.append(some)
        return np.concatenate(flat) if flat else self.ids[:0], counts

    def _is_plain(self, text: str) -> bool:
        return not _NOT_PLAIN.search(text) and not any(mark in text for mark in self.marks)

    def _any(self, text: str) -> tuple[np.ndarray, int]:
        pieces = self.cut_any(text)
        new = [piece for piece in dict.fromkeys(pieces) if piece not in self.texts]
        if new:
            self.texts.update(zip(new, self._learn(new).tolist()))
        at = np.fromiter(map(self.texts.__getitem__, pieces), np.int64, len(pieces))
        return gathered(self.ids, self.starts[at], self.lengths[at]), int(self.lengths[at].sum())

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer("".join(texts).encode("latin-1"), np.uint8)
        begins = np.cumsum([0, *map(len, texts)])
        if not len(data):
            return self.ids[:0], np.zeros(len(texts), np.int64)
        data, starts, ends = self.cut(data, begins[:-1])
        hashes = span_hashes(data, starts, ends)
        # Long pieces are rare but can be made to share a hash, so they are told apart by their bytes.
        for i in np.flatnonzero(ends - starts > LONGEST_HASHED).tolist():
            hashes[i] = self.long.setdefault(data[starts[i] : ends[i]].tobytes(), len(self.long))
        pieces = pa.array(hashes).dictionary_encode()
        hashes, at = pieces.dictionary.to_numpy(), pieces.indices.to_numpy()
        where = np.zeros(len(hashes), np.int64)
        where[at] = np.arange(len(at))

        def pieces_at(chosen: np.ndarray) -> list[str]:
            # Cut out all at once, each with a place for a zero byte, which plain texts do not hold.
            begin, size = starts[where[chosen]], (ends - starts)[where[chosen]] + 1
            line = gathered(np.append(data, np.uint8(0)), begin, size)
            line[np.cumsum(size) - 1] = 0
            return line.tobytes().decode("latin-1").split("\0")[:-1]

        at = self._places_of_hashes(hashes, pieces_at)[at]
        lengths = self.lengths[at]
        through = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, begins)]
        return gathered(self.ids, self.starts[at], lengths), np.diff(through)
