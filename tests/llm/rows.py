"""Small made-up documents with the odd cases that every job must take."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, ids string, name string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def odd_documents(spark):
    rng = random.Random(5)
    base = words(rng, 120)
    near = base[:60] + ["changed"] + base[61:]
    texts = [None, None, "", "", " \n\t ", "a", "'s 'll don't", "x" * 3000, "1 2 3", "naïve Σας 日本語 🎉\x1f", " ".join(base), " ".join(base), " ".join(near)]
    texts += [" ".join(words(rng, 40)) for _ in range(8)] + [" ".join(words(rng, 9000))]
    rows = [(i, t, rng.choice(["en", "fr", None]), None, None, "x", None, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
