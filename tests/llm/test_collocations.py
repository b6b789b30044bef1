"""Phrases against a plain count of every run of words in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from gameform.llm import text_blocks
from gameform.llm.collocations import collocations, phrase_counts

SCHEMA = "text string, lang string, rank string, n string, phrase string"


def lowered(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain_counts(docs) -> dict:
    counts = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split("[.,;:!?\n-\r]", lowered(text or "")):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts


def plain_phrases(docs, least: int, top: int) -> list[tuple]:
    out = []
    for lang, f in plain_counts(docs).items():
        n = sum(c for p, c in f.items() if " " not in p)
        found = []
        for phrase, a in f.items():
            words = phrase.split(" ")
            if a < least or len(words) < 2:
                continue
            inside = any(
                f" {phrase} " in f" {longer} " and longer != phrase and 100 * c >= 80 * a for longer, c in f.items() if c >= least
            )
            cuts = [(2_000_000 * a // (f[" ".join(words[:k])] + f[" ".join(words[k:])]), k, f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min(cuts)
            if not inside:
                found.append((-score, -a, phrase.encode(), (lang, phrase, a, l, r, n, score)))
        out += [(rank, *row) for rank, (*_, row) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def invented(seed: int, n: int) -> list[tuple]:
    """Made-up texts with shared passages, loops of words, marks, odd blanks and hardly known languages."""
    rng = random.Random(seed)
    passage = [" ".join(rng.choices("uvwxyz", k=rng.randint(5, 30))) for _ in range(4)]
    docs = [(None, "en"), ("", None), (" \t\n", "en"), ("a b a b a b a b a b a", "en"), ("One", None), ("x" * 5000, "de")]
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(1, 6)):
            parts.append(rng.choice(passage) if rng.random() < 0.4 else " ".join(rng.choices(["a", "B", "c", "é", "The", "of", "r%d" % rng.randrange(500)], k=rng.randint(1, 12))))
        docs.append((rng.choice([" ", ". ", "\n", "  ", "\t", "!?"]).join(parts), rng.choice(["en", "en", "de", None])))
    return docs + docs[:3]


@pytest.mark.parametrize("seed,least", [(1, 30), (2, 5)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, seed, least):
    monkeypatch.setattr(text_blocks, "BLOCK_WORDS", 500)
    monkeypatch.setattr(text_blocks, "PART_WORDS", 2000)
    docs = invented(seed, 300)
    rows = spark.createDataFrame([(*d, "r", "n", "p") for d in docs], SCHEMA).repartition(3)
    got = collocations(rows, min_count=least, top=40).collect()
    assert sorted((r.rank, r.lang, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got) == plain_phrases(docs, least, 40)


def test_paths_hold_repeated_passages(spark):
    passage = "one two three four five six seven"
    rows = spark.createDataFrame([(f"{i} . {passage}.", "en") for i in range(6)] + [("five six seven eight", "en")] * 6, "text string, lang string")
    counts, passages, total = phrase_counts(rows, 5)
    assert {(" ".join(r.words), r.n) for r in passages.collect()} == {(passage, 6), ("five six seven eight", 6)}
    assert {r.phrase: r.n for r in counts.collect()}["five six seven"] == 12
    assert total.first().words == 6 * 8 + 24


def test_no_documents(spark, no_documents):
    assert collocations(no_documents).collect() == []
