import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyroll.llm import conversation_trie, source_mix, word_runs
from tests.llm.rows import odd_documents

# Mixing sources ------------------------------------------------------------------------------

SIZES = "doc_id long, source string, size long, extra string"


def shared_out(sizes: dict, weights: dict, most: int) -> dict:
    """Share all words by weight, again and again with what a source cannot give."""
    given, free, excess = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while excess > 1e-9 and free:
        total = sum(weights[s] for s in free)
        for s in free:
            given[s] += excess * weights[s] / total
        over = {s for s in free if given[s] >= most * sizes[s]}
        excess = sum(given[s] - most * sizes[s] for s in over)
        given.update({s: float(most * sizes[s]) for s in over})
        free -= over
    return given


@pytest.mark.parametrize("block", [1, 7, 4096])
def test_each_source_gives_its_target(spark, block):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", "", None]), rng.choice([0, 1, 5, 40]), "x") for i in range(150)]
    rows += [(1000, "tiny", 3, None), (1001, "none", 0, None), (7, "a", 5, "x"), (7, "a", 5, "x"), (None, "a", 9, None), (1002, "long", 9000, None)]
    sizes = spark.createDataFrame(rows, SIZES)
    held = collections.Counter()
    for _, source, size, _ in rows:
        held[source] += size
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(held, key=str))}
    placed, pieces = source_mix.mix(sizes, spark.createDataFrame(list(weights.items()), "source string, weight int"), block)
    placed, pieces = placed.collect(), pieces.collect()
    assert collections.Counter((r.doc_id, r.size) for r in placed) == collections.Counter((r[0], r[2]) for r in rows)

    targets = shared_out(held, weights, 3)
    number = {r.source_no: r for r in placed if r["size"]}
    names = {n: s for s in held for n, r in number.items() if r.source_size == held[s] and abs(r.target - targets[s]) < 1e-6}
    taken = collections.Counter()
    for p in pieces:
        taken[names[p.source_no]] += p.n_words
    for source, target in targets.items():
        assert target - 1 - 1e-6 <= taken[source] <= target + 1e-6

    # A slot holds one source, and its pieces follow each other without a gap.
    slots = collections.defaultdict(list)
    for p in pieces:
        slots[p.slot, p.source_no].append((p.place, p.n_words))
    for parts in slots.values():
        at = 0
        for place, n in sorted(parts):
            assert place == at
            at += n
        assert at <= block


def test_every_stretch_of_the_schedule_keeps_the_shares(spark):
    shares = spark.createDataFrame([(1, 0.0, 0.5), (2, 0.5, 0.8), (3, 0.8, 1.0)], "source_no int, low double, high double")
    drawn = sorted(source_mix.schedule(spark, shares, 1000).collect())
    assert [r.slot for r in drawn] == list(range(1000))
    seen = collections.Counter()
    for r in drawn:
        assert r.block == seen[r.source_no]
        seen[r.source_no] += 1
        for source, share in ((1, 0.5), (2, 0.3), (3, 0.2)):
            assert abs(seen[source] - share * (r.slot + 1)) < 6


def test_no_words_give_no_pieces(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    for rows in ([], [(1, "a", 0, None)]):
        placed, pieces = source_mix.mix(spark.createDataFrame(rows, SIZES), weights)
        assert placed.count() == len(rows) and pieces.count() == 0


# Periodic runs -------------------------------------------------------------------------------

def runs_by_hand(words: list, least: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start : start + length]
            shorter = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if length >= max(least, 2 * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_are_those_found_by_trying_every_period():
    rng = random.Random(8)
    for _ in range(400):
        least = rng.choice([2, 3, 5, 12])
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 50))]
            start, period = rng.randint(0, len(words)), rng.randint(1, 9)
            texts.append(words[:start] + [words[start + (i - start) % period] if start + period <= len(words) else 0 for i in range(start, len(words))])
        offset, expected = 0, []
        for words in texts:
            expected += [(s + offset, length, p) for s, length, p in runs_by_hand(words, least)]
            offset += len(words)
        numbers = np.array([w for t in texts for w in t], dtype=np.int64)
        of_text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        assert [tuple(r) for r in word_runs.find_runs(numbers, of_text, least).tolist()] == expected


def test_collapsed_texts_keep_one_period(spark, monkeypatch):
    rows = [(1, ["x"] + "a b c".split() * 5 + ["y"]), (2, None), (3, []), (4, [None] * 12), (5, "a b c".split() * 3), (1, ["z"] * 40), (None, ["w"])]
    docs = spark.createDataFrame(rows, "id long, words array<string>").withColumn("runs", F.lit("mine"))
    found = word_runs.collapse_runs(docs).collect()
    assert {r.runs for r in found} == {"mine"}
    got = sorted((str(r.id), [tuple(x) for x in r.collapsed.runs], r.collapsed.kept) for r in found)
    assert got == [
        ("1", [(0, 40, 1)], ["z"]),
        ("1", [(1, 15, 3)], ["x", "a", "b", "c", "y"]),
        ("2", [], []), ("3", [], []), ("4", [(0, 12, 1)], [None]),
        ("5", [], "a b c".split() * 3), ("None", [], ["w"]),
    ]
    with pytest.raises(ValueError):
        word_runs.collapse_runs(docs, into="runs")
    assert word_runs.collapse_runs(docs.limit(0)).count() == 0


def test_runs_of_odd_documents(spark):
    docs = odd_documents(spark).withColumn("words", F.split(F.coalesce("text", F.lit("")), r"\s+"))
    for r in word_runs.collapse_runs(docs).collect():
        assert [tuple(x) for x in r.collapsed.runs] == (runs_by_hand(r.words, 12) if len(r.words) < 500 else [])


# Conversations -------------------------------------------------------------------------------

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def tree_by_hand(rows: list) -> list[tuple]:
    rows = [(c, tuple((role or "", text or "") for role, text in turns or [])) for c, turns, _ in rows]
    members = collections.defaultdict(list)
    for c, turns in rows:
        for d in range(len(turns) + 1):
            members[turns[:d]].append((c, len(turns)))

    def least(node):
        return min((c for c, _ in members[node] if c is not None), default=None)

    children = collections.Counter(node[:-1] for node in members if node)
    out = []
    for node, held in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c, n in held if n == len(node) and c is not None)))
        out.append((
            least(node), len(node), least(node[:-1]) if node else None, len(held), children[node],
            sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("part_rows", [1, 4, 1000])
def test_tree_holds_every_beginning_once(spark, part_rows):
    """Conversations made up for this test: short ones over few turns, so that many begin alike."""
    rng = random.Random(part_rows)
    turns = [("user", "hello"), ("user", "hi"), ("bot", "hello"), ("bot", ""), (None, None), ("", "5:x"), ("use", "r:hello"), ("user", "é🎉")]
    rows = [(rng.choice([i, i * 5000, 7]), [rng.choice(turns[: rng.choice([1, 2, 8])]) for _ in range(rng.randint(0, 5))], "x") for i in range(60)]
    rows += [(70, None, None), (None, [("user", "hello")], None), (71, [("user", "hello")] * 300, None), (72, [("user", "hello")] * 299, None)]
    found = conversation_trie.prefix_tree(spark.createDataFrame(rows, CONVERSATIONS), part_rows)
    assert sorted(map(tuple, found.collect()), key=str) == tree_by_hand(rows)


def test_no_conversations_have_no_tree(spark):
    assert conversation_trie.prefix_tree(spark.createDataFrame([], CONVERSATIONS)).count() == 0
