import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyroll.llm import byte_bpe, exact_dedup, language_id, packing, personal_data, similarity_join, token_files
from tallyroll.llm.huffman import Codebook, code_lengths
from tallyroll.llm.tables import scratch_path
from tests.llm.rows import SCHEMA, odd_documents, words


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def check_copies(marked, texts):
    for r in marked:
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_copies_are_equal_texts(docs, texts):
    marked = exact_dedup.mark_copies(docs).collect()
    assert len(marked) == len(texts)
    check_copies(marked, texts)


def test_block_names_do_not_depend_on_hashes(docs, texts):
    """With a hint that nearly all blocks share, names still stand for contents."""
    rows = docs.select(F.col("doc_id").alias("id"), F.lit(0).alias("mark"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    named = exact_dedup.name_texts(rows, block_bytes=7, mark=lambda b: F.length(b) % 2).collect()
    assert len(named) == len(texts)
    names = {r.id: (r.level, r.name) for r in named}
    assert all((names[a] == names[b]) == (texts[a] == texts[b]) for a in texts for b in texts)


def test_repeated_rows_are_copies(docs):
    marked = exact_dedup.mark_copies(docs.filter("doc_id = 5").union(docs.filter("doc_id = 5"))).collect()
    assert [(r.group_size, r.kept) for r in marked] == [(2, True)] * 2


def jaccard(a: str, b: str) -> float:
    a, b = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := t.encode().split()) else set() for t in (a, b))
    return len(a & b) / len(a | b) if a and b else 0.0


def test_similarity_join_finds_all_links(spark):
    rng = random.Random(3)
    made = []
    for _ in range(12):
        base = words(rng, rng.choice([3, 6, 40, 90]))
        for _ in range(9):
            own = list(base)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = "new" + words(rng, 1)[0]
            made.append(" ".join(own))
    made += [None, "", "  "]
    found = {r.doc_id: r for r in similarity_join.join_similar(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()}
    assert len(found) == len(made)
    near = {i: [j for j, u in enumerate(made) if i != j and jaccard(t or "", u or "") >= 0.8] for i, t in enumerate(made)}
    for i, others in near.items():
        assert found[i].n_links == len(others)
        seen, todo = {i}, [i]
        while todo:
            new = [j for j in near[todo.pop()] if j not in seen]
            seen.update(new)
            todo += new
        assert found[i].class_id == min(seen)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "_BLOCK_DOCS", 4)
    base = words(random.Random(8), 80)
    made = [" ".join(base[:i] + ["other"] + base[i + 1 :]) for i in range(0, 80, 4)]
    found = similarity_join.join_similar(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    near = {i: sum(i != j and jaccard(t, u) >= 0.8 for j, u in enumerate(made)) for i, t in enumerate(made)}
    assert {r.doc_id: r.n_links for r in found} == near
    assert {r.class_id for r in found} == {0}


def test_bpe_equals_the_reference_tokenizer(docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    import base64

    with open(tokenizer_file(byte_bpe.RANKS_FILE), "rb") as f:
        ranks_file = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.round_trip(docs, ranks_file).collect():
        assert r.ids == known.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]
    rng = random.Random(1)
    made = ["".join(rng.choice("ab'rlstve  \n\t12²é.,-\xa0") for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    ids, counts = byte_bpe._loaded(ranks_file)[1].encode(made)
    ends = np.cumsum(counts)
    assert all(ids[e - n : e].tolist() == known.encode_ordinary(t) for t, n, e in zip(made, counts, ends))


def test_token_files_hold_the_library_s_ids(spark, docs, texts):
    from tokenizers import Tokenizer

    with open(tokenizer_file(token_files.TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer = f.read()
    known = Tokenizer.from_str(tokenizer)
    read = {r.doc_id: r for r in token_files.store_tokens(docs, tokenizer, scratch_path(spark, "token-test")).collect()}
    start = 0
    for i in sorted(texts):
        ids = np.array([*known.encode(texts[i], add_special_tokens=False).ids, token_files.END_ID], "<u4")
        assert read[i].start == start and zlib.crc32(read[i].ids) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_new_pieces_keep_their_own_ids():
    from tokenizers import Tokenizer

    with open(tokenizer_file(token_files.TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer = f.read()
    known = Tokenizer.from_str(tokenizer)
    # Made-up texts: a lone no-break space has no ids, "hello," has two words.
    made = ["\u201c \xa0 hello,", "\u201c hello, you", "a \xa0 b \u201c", "hello,"]
    rng = random.Random(3)
    made += ["".join(rng.choice("ab,'s1 \n\t\r\xa0\u3000\u201cİé\u0301日🎉") for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    token_files._loaded.cache_clear()
    ids, counts = token_files._loaded(tokenizer).encode(made)
    ends = np.cumsum(counts)
    for text, n, end in zip(made, counts, ends):
        assert ids[end - n : end].tolist() == known.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n, kinds", [(0, 3), (1, 1), (10, 3), (5000, 700)])
def test_huffman_round_trip(n, kinds):
    symbols = np.minimum(np.random.default_rng(n).zipf(1.3, n), kinds)
    lengths = code_lengths(np.bincount(symbols, minlength=kinds + 1), 11)
    book = Codebook(lengths)
    assert lengths.max(initial=0) <= 11
    assert (book.decode(*book.encode(symbols), n) == symbols).all()


def test_plain_personal_data_follows_the_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(2)
    for _ in range(20000):
        text = "".join(rng.choice("0123456789012..@@ab-+ ()") for _ in range(rng.randint(0, 50)))
        expected = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = [int(c) for c in m[0] if c.isdigit()]
                if {
                    "email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": 10 <= len(digits) <= 15,
                }[kind]:
                    expected.append((kind, *m.span()))
        assert personal_data.plain_spans(text) == sorted(expected, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_segment_model_finds_other_styles(spark):
    # Invented numbers and addresses, made up for this test.
    rng = random.Random(4)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    made = [f"call +1 ({rng.randint(200, 999)}) 555-{number(4)} or write to u{number(2)}.x@mail.example.org, order {number(9)}" for _ in range(60)]
    made += ["ask (212) 555-0187 today", "in 2021-03-04 and 1,234,567", None, ""]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    found = {r.doc_id: [(s.kind, made[r.doc_id][s.start : s.end]) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[60] == [("phone", "(212) 555-0187")]
    assert found[61] == found[62] == found[63] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[60] == "ask <PHONE> today" and masked[61] == made[61] and masked[62] is None
    assert "<EMAIL>" in masked[0] and "<PHONE>" in masked[0]


def test_counts_are_of_what_the_fixed_rules_find(spark, tmp_path):
    # Invented numbers, made up for this test.
    rng = random.Random(4)
    made = [f"call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}, order {rng.randint(10**8, 10**9)}" for _ in range(60)]
    made += ["ask (212) 555-0187 today"]
    spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in personal_data.find_in_documents(spark, str(tmp_path)).collect()}
    assert rows[0].n_phone == 1
    assert (rows[60].n_phone, rows[60].base_sha256, rows[60].spans) == (0, hashlib.sha256(b"").hexdigest(), "phone:4:18")


def test_written_out_addresses_are_found_whole(spark):
    # Invented addresses, made up for this test.
    rng = random.Random(6)
    made = [f"write to und.{rng.randint(10, 99)}@mail{i % 10}.example.com now" for i in range(60)] + ["x a@b.c, _a@b-.c- y", "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1"]
    written = ["jane [at] mail [dot] example [dot] org", "und.34 [at] mail7 [dot] example [dot] com", "a.b-c.d_e [at] m-1 [dot] dept [dot] site [dot] example [dot] org"]
    docs = spark.createDataFrame(list(enumerate(made + [f"ask {w} today" for w in written])), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert [found[len(made) + i] for i in range(len(written))] == [[("email", 4, 4 + len(w))] for w in written]
    with pytest.raises(ValueError):
        personal_data.SegmentModel().train([("call 5550100", [("phone", 0, 12)])])


def test_rows_of_numbers_are_found_to_the_last(spark):
    # Invented numbers, made up for this test.
    rng = random.Random(8)
    made = [f"call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}, order {rng.randint(10**8, 10**9)}" for _ in range(60)]
    numbers = [f"({212 + i % 700}) 555-{1000 + i % 9000}" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate([*made, " ".join(numbers)])), "doc_id long, text string")
    text = " ".join(numbers)
    (row,) = personal_data.find_personal_data(docs).filter("doc_id = 60").collect()
    assert [(s.kind, text[s.start : s.end]) for s in row.spans] == [("phone", n) for n in numbers]


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    guessed = language_id.identify_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    held = guessed.join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null and lang_pred <> 'und'")
    right, n = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_texts_without_letters_have_no_language(docs, texts):
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.learn_languages(docs)).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {i for i, t in texts.items() if not any(c.isalpha() for c in t)}
    assert all(0 <= r.score <= 1 for r in found.values())


def test_packing_keeps_to_the_budget(docs):
    rows = packing.pack(docs, packing.word_tokens(F.col("text")), buckets=4, batch_tokens=500).collect()
    assert sorted(r.doc_id for r in rows) == list(range(docs.count()))
    batches = {}
    for r in rows:
        assert r.n_tokens <= r.padded_to
        batches.setdefault((r.padded_to, r.batch), []).append(r.place)
    for (padded, _), places in batches.items():
        assert sorted(places) == list(range(len(places)))
        assert len(places) == 1 or len(places) * padded <= 500


def test_documents_are_packed_by_token_ids(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(tokenizer_file(token_files.TOKENIZER_FILE))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    lengths = {r.doc_id: r.n_tokens for r in packing.pack_documents(spark, str(tmp_path)).collect()}
    assert lengths == {i: len(known.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}


def test_boundaries_are_optimal():
    from itertools import combinations

    rng = np.random.default_rng(0)
    for _ in range(100):
        lengths = np.unique(rng.integers(0, 30, rng.integers(1, 9)))
        counts, buckets = rng.integers(1, 9, len(lengths)), int(rng.integers(1, 5))
        padding = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))
        least = min(padding((*chosen, lengths[-1])) for k in range(min(buckets, len(lengths))) for chosen in combinations(lengths[:-1], k))
        found = packing.best_boundaries(lengths, counts, buckets)
        assert len(found) <= buckets and padding(found) == least


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    with open(tokenizer_file(byte_bpe.RANKS_FILE), "rb") as f:
        ranks_file = f.read()
    with open(tokenizer_file(token_files.TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer = f.read()
    for result in (
        exact_dedup.mark_copies(none), similarity_join.join_similar(none), byte_bpe.round_trip(none, ranks_file),
        token_files.store_tokens(none, tokenizer, scratch_path(spark, "no-tokens")), personal_data.find_personal_data(none),
        language_id.keep_identified(none), packing.pack(none, F.length("text")),
    ):
        assert result.count() == 0


def test_forest_finds_links_at_the_threshold(spark):
    """Pairs just above the threshold are the hardest to find."""
    rng = random.Random(21)
    made = []
    for _ in range(300):
        base = words(rng, 100)
        made += [" ".join(base), " ".join(base[:30] + ["other"] + base[31:70] + ["another"] + base[71:])]
    near = {i for i in range(0, 600, 2) if jaccard(made[i], made[i + 1]) >= 0.8}
    assert len(near) > 250
    found = {r.doc_id: r for r in similarity_join.join_similar(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()}
    assert sum(found[i + 1].class_id == i for i in near) >= 0.99 * len(near)
    assert sum(r.n_links for r in found.values()) <= 2 * len(near)


def test_halves_of_the_forest_tell_what_is_missed():
    assert similarity_join.share_found(0, 0, 0) == 1
    assert similarity_join.share_found(3, 0, 0) == 0
    assert similarity_join.share_found(90, 80, 72) == pytest.approx(0.98)
