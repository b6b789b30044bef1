"""Made-up documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, row string, size string"
SYLLABLES = ["an", "the", "or", "ti", "re", "st", "on", "é", "ou"]


def invented_text(rng: random.Random, n_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words))


@pytest.fixture(scope="session")
def odd_documents() -> list[tuple]:
    """Copies, near copies, nulls, empty and very long texts, repeated rows, and columns named like results."""
    rng = random.Random(3)
    base = invented_text(rng, 300).split(" ")
    texts = [" ".join(base), " ".join(base), None, None, "", " \n\t ", "One", "one two", "One two", invented_text(rng, 60_000)]
    for edits in (1, 2, 3, 5, 8, 12, 20):
        words = list(base)
        for _ in range(edits):
            words[rng.randrange(len(words))] = "changed%d" % rng.randrange(10**6)
        texts.append(" ".join(words))
    texts += [invented_text(rng, rng.randint(1, 80)) for _ in range(40)]
    sources = ["a", "b", None, "c", "é"]
    rows = [(i, t, "en", sources[i % 5], "x", "y", "z") for i, t in enumerate(texts)]
    return rows + [rows[0], (None, None, None, None, None, None, None), (None, "one two", None, "a", None, None, None)]


@pytest.fixture()
def documents(spark, odd_documents):
    return spark.createDataFrame(odd_documents, SCHEMA)


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
