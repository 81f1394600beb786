"""Small documents made up for the tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, hash string, size int"


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n))


def documents(spark, texts: list, sources: list | None = None, ids: list | None = None):
    """One document per text; the last three columns carry names that operators use themselves."""
    sources = sources or ["s"] * len(texts)
    ids = ids or list(range(len(texts)))
    rows = [(i, t, "en", s, 0, 0.5, "x", 1) for i, t, s in zip(ids, texts, sources, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " ", "\n\n", "a", "a b  c\n", "Ünï cödé\tß", sentence(1, 3000), sentence(2, 80), sentence(2, 80), "x" * 3000]
