"""The backoff model against a plain one in Python that sums over whole vocabularies."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from gameform.llm import katz

from pyspark.sql import functions as F

START, END = ("start",), ("end",)


def tokens(text: str | None) -> list:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall("[^ \t-\r]+", lowered), END]


class PlainModel:
    """Word-pair backoff from plain dictionaries."""

    def __init__(self, texts: list):
        self.words, self.pairs = Counter(), defaultdict(Counter)
        for text in texts:
            before = START
            for w in tokens(text):
                self.words[w] += 1
                self.pairs[before][w] += 1
                before = w
        self.n = sum(self.words.values())
        spectrum = lambda counts: [0, *[Counter(counts)[r] for r in range(1, 7)]]
        self.word_losses = katz.losses(spectrum(self.words.values()))
        self.pair_losses = katz.losses(spectrum([c for x in self.pairs.values() for c in x.values()]))

    def word(self, w) -> float:
        if self.words[w]:
            return (self.words[w] - self.word_losses[min(self.words[w], 5)]) / self.n
        return 1.0 - sum(self.word(x) for x in self.words) if self.n else 1.0

    def pair(self, before, w) -> float:
        after = self.pairs.get(before)
        if not after:
            return self.word(w)
        seen = {x: (c - self.pair_losses[min(c, 5)]) / sum(after.values()) for x, c in after.items()}
        if w in seen:
            return seen[w]
        return (1 - sum(seen.values())) / (1 - sum(self.word(x) for x in seen)) * self.word(w)

    def score(self, text) -> float:
        found = tokens(text)
        return sum(math.log10(self.pair(a, b)) for a, b in zip([START, *found], found))


def made_up_texts(n: int, seed: int = 5) -> list:
    """Texts made up for this test: common and rare words, and words that only some texts know."""
    rng = random.Random(seed)
    common = ["the", "The", "of", "é", "a.b", "x"]
    texts = [" ".join(rng.choices([*common, *["w%d" % rng.randrange(60) for _ in range(4)]], k=rng.randint(1, 15))) for _ in range(n)]
    return [*texts, None, "", " \n\t", "same text", "same text", "long " * 3000]


@pytest.mark.parametrize("spread", [1 << 20, 4])
def test_scores_equal_a_plain_model(spark, monkeypatch, spread):
    monkeypatch.setattr("gameform.llm.text_blocks.PART_WORDS", 900)
    monkeypatch.setattr(katz, "SPREAD", spread)
    texts = made_up_texts(120)
    learned = lambda i: zlib.crc32(str(i).encode()) % 7 != 2
    rows = spark.createDataFrame([(i, t, "s", "c") for i, t in enumerate(texts)], "doc_id long, text string, score string, contexts string").repartition(3)
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    got = {r.doc_id: r for r in katz.katz_scores(rows, training).collect()}
    model = PlainModel([t for i, t in enumerate(texts) if learned(i)])
    assert len(got) == len(texts) and 0 < sum(r.held_out for r in got.values()) < len(texts)
    for i, text in enumerate(texts):
        r, found = got[i], tokens(text)
        base = sum(math.log10((model.words[w] + 1) / (model.n + len(model.words) + 1)) for w in found)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (not learned(i), len(found), sum(model.words[w] > 0 for w in found), model.n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, model.score(text), rel_tol=1e-9)


def test_probabilities_behind_every_word_add_up_to_one():
    model = PlainModel(made_up_texts(60))
    for before in [START, "the", "x", "w1", "never seen"]:
        assert math.isclose(sum(model.pair(before, w) for w in [*model.words, "unknown"]), 1.0, rel_tol=1e-9)


def test_nothing_to_learn_from(spark, no_documents, documents):
    assert katz.katz_scores(no_documents, F.lit(True)).collect() == []
    rows = katz.katz_scores(documents, F.lit(False)).collect()
    assert len(rows) == documents.count() and all(r.score == r.base_score == 0 and r.train_tokens == 0 for r in rows)
