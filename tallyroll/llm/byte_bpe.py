"""Byte-level BPE encoding and decoding.

Distinct pieces are laid out as padded matrices of token ids, one matrix for each range of
lengths.  In every round each row merges its leftmost pair of minimum rank; pairs are looked up
by hash, and rows without a pair to merge leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.lookup import KeyIndex
from tallyroll.llm.pieces import CLASS_OF, SPACE, PieceEncoder, endings
from tallyroll.llm.spans import gathered
from tallyroll.llm.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

_NONE = np.int32(np.iinfo(np.int32).max)
_LONGEST_ROW = 512


def cut_pieces(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut Latin-1 texts as PATTERN does: runs of one class, a blank going with what follows it."""
    kinds = CLASS_OF[data]
    begin = np.zeros(len(data) + 1, bool)
    begin[begins] = True
    first = begin.copy()
    first[1:-1] |= kinds[1:] != kinds[:-1]
    # The last character of white space before other text; a blank joins that text.
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~begin[1:-1])
    first[last] = True
    first[last[data[last] == ord(" ")] + 1] = False
    quotes = np.flatnonzero((data == ord("'")) & first[:-1])
    quotes, lengths = endings(data, quotes, begins)
    first[quotes + 1] = False
    first[quotes + lengths] = True
    starts = np.flatnonzero(first[:-1])
    return data, starts, np.append(starts[1:], len(data))


class Vocabulary:
    """Token bytes, and the token that each pair of tokens merges to."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(ranks.items(), key=lambda t: t[1])
        self.flat = np.frombuffer(b"".join(t for t, _ in tokens), np.uint8)
        size = tokens[-1][1] + 1
        self.lengths = np.zeros(size, np.int64)
        ids = [i for _, i in tokens]
        self.lengths[ids] = [len(t) for t, _ in tokens]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        ]
        self.index = KeyIndex(np.array([p for p, _ in pairs], np.uint64))
        self.merged = np.array([*(r for _, r in pairs), _NONE], np.int32)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, which is also the id it merges to; _NONE for no such token."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        return np.where((left >= 0) & (right >= 0), self.merged[self.index.find(keys.view(np.uint64).ravel())].reshape(left.shape), _NONE)

    def merge_matrix(self, rows: np.ndarray) -> np.ndarray:
        """Merge all rows (ids padded with -1) to the end."""
        done = np.full_like(rows, -1)
        alive = np.arange(len(rows))
        ranks = self.ranks_of(rows[:, :-1], rows[:, 1:])
        while len(alive):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            ended = best == _NONE
            if ended.any():
                done[alive[ended], : rows.shape[1]] = rows[ended]
                keep = ~ended
                alive, rows, ranks, at, best = alive[keep], rows[keep], ranks[keep], at[keep], best[keep]
                if not len(alive):
                    break
                width = max(2, int((rows >= 0).sum(axis=1).max()))
                rows, ranks = rows[:, :width], ranks[:, : width - 1]
            n, width = rows.shape
            line = np.arange(n)
            columns = np.arange(width)
            moved = np.minimum(columns + (columns > at[:, None]), width - 1)
            rows = np.take_along_axis(rows, moved, axis=1)
            rows[:, -1] = -1
            rows[line, at] = best
            ranks = np.take_along_axis(ranks, np.minimum(moved[:, :-1], width - 2), axis=1)
            ranks[:, -1] = _NONE
            ranks[line, at] = self.ranks_of(rows[line, at], rows[line, at + 1])
            inner = at > 0
            ranks[line[inner], at[inner] - 1] = self.ranks_of(rows[line[inner], at[inner] - 1], rows[line[inner], at[inner]])
        return done

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The same for one very long piece, with a heap of pairs instead of a row."""
        token = ids.tolist()
        before, after = [*range(-1, len(token) - 1)], [*range(1, len(token)), -1]
        rank = self.ranks_of(ids[:-1], ids[1:]).tolist()
        heap = [(r, i) for i, r in enumerate(rank) if r != _NONE]
        heapq.heapify(heap)
        rank.append(_NONE)

        def renew(i: int) -> None:
            j = after[i]
            rank[i] = int(self.ranks_of(np.array([token[i]]), np.array([token[j]]))[0]) if j >= 0 else _NONE
            if rank[i] != _NONE:
                heapq.heappush(heap, (rank[i], i))

        while heap:
            r, i = heapq.heappop(heap)
            if rank[i] != r:
                continue
            gone = after[i]
            token[i], after[i], rank[gone] = r, after[gone], _NONE
            if after[i] >= 0:
                before[after[i]] = i
            token[gone] = -1
            renew(i)
            if before[i] >= 0:
                renew(before[i])
        merged = np.array(token, np.int32)
        return merged[merged >= 0]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [p.encode() for p in pieces]
        sizes = np.array([len(b) for b in raw])
        flat = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        counts = np.ones(len(raw), np.int64)
        low = 0
        parts, owners = [], []
        for high in (1, 4, 6, 8, 10, 13, 16, 24, 48, 128, _LONGEST_ROW):
            chosen = np.flatnonzero((sizes > low) & (sizes <= high))
            low = high
            if not len(chosen):
                continue
            columns = np.arange(max(high, 2))
            inside = columns < sizes[chosen][:, None]
            rows = np.where(inside, flat[np.where(inside, starts[chosen][:, None] + columns, 0)], np.int32(-1))
            rows = self.merge_matrix(rows)
            counts[chosen] = (rows >= 0).sum(axis=1)
            parts.append(rows[rows >= 0])
            owners.append(chosen)
        for i in np.flatnonzero(sizes > _LONGEST_ROW):
            one = self.merge_long(flat[starts[i] : starts[i] + sizes[i]])
            counts[i] = len(one)
            parts.append(one)
            owners.append(np.array([i]))
        # Back from the order of the matrices to that of the pieces.
        order = np.concatenate(owners)
        held = np.concatenate(parts)
        begins = np.zeros(len(raw), np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        return gathered(held, begins, counts), counts

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and the number of bytes of each."""
        lengths = self.lengths[ids]
        return gathered(self.flat, self.starts[ids], lengths), lengths


@lru_cache(maxsize=2)
def _loaded(ranks_file: bytes) -> tuple[Vocabulary, PieceEncoder]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    vocabulary = Vocabulary(ranks)
    return vocabulary, PieceEncoder(cut_pieces, regex.compile(PATTERN).findall, vocabulary.encode_pieces)


def encoder(ranks_file: bytes):
    """A column function from text to its array of token ids; null counts as empty text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, counts = _loaded(ranks_file)[1].encode([t or "" for t in texts.to_pylist()])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids, pa.int32()))

    return encode


def decoder(ranks_file: bytes):
    """A column function from an array of token ids to the bytes they stand for."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        vocabulary, out = _loaded(ranks_file)[0], []
        for i in range(0, len(ids), 256):
            part = ids.slice(i, 256)
            data, lengths = vocabulary.decode(part.flatten().to_numpy())
            ends = np.cumsum(part.value_lengths().fill_null(0).to_numpy())
            cuts = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], ends])]
            whole = data.tobytes()
            out += [whole[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.array(out, pa.binary())

    return decode


def round_trip(docs: DataFrame, ranks_file: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ids (array of token ids) and decoded (the bytes decoded
    from them).  A null text counts as empty and has no ids; repeated rows are encoded alike;
    other columns are not read."""
    encoded = docs.select(F.col(id_column), encoder(ranks_file)(F.col(text_column)).alias("ids"))
    return encoded.select(id_column, "ids", decoder(ranks_file)(F.col("ids")).alias("decoded"))


def joined_digest(ids: Column) -> Column:
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)


def encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        ranks_file = f.read()
    coded = round_trip(read_table(spark, folder, "documents"), ranks_file)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        joined_digest(F.col("ids")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
