"""Scoring or counting many texts at once takes no more memory than doing so with a few."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tallyroll.llm.language_id import ContextTrees
from tallyroll.llm.token_files import _COUNTED_PIECES, _loaded, read_tokenizer, token_counter


def test_code_lengths_take_bounded_memory():
    trees = ContextTrees(["en", "fr"], np.array([0, 1]), np.array([97, 98], np.uint64), np.array([1, 1]))
    texts = ["plain words " * 100] * 2000
    tracemalloc.start()
    lengths = trees.code_lengths(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.ptp(lengths, axis=0).max() < 1e-6
    assert peak < 30_000_000


def test_token_counts_take_bounded_memory(spark):
    count = token_counter(read_tokenizer()).func
    batch = pa.array([None, *["plain words " * 100] * 5000, ""])
    next(count(iter([batch[:1]])))
    tracemalloc.start()
    (counts,) = count(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts[0].as_py() == counts[-1].as_py() == 0
    assert len(set(counts[1:-1].to_pylist())) == 1 and len(counts) == len(batch)
    assert peak < 60_000_000


def test_each_piece_is_encoded_once_while_counting(spark, monkeypatch):
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [a + b + c + d for a in letters for b in letters for c in letters for d in letters[:12]]
    text = " ".join(words)
    tokenizer = read_tokenizer()
    pieces, encoded = _loaded(tokenizer, _COUNTED_PIECES), []
    encode = pieces.encode_pieces
    monkeypatch.setattr(pieces, "encode_pieces", lambda new: encoded.extend(new) or encode(new))
    (counts,) = token_counter(tokenizer).func(iter([pa.array([text, text, None])]))
    assert counts[0] == counts[1] and counts[2].as_py() == 0
    assert sorted(encoded) == sorted(words)
