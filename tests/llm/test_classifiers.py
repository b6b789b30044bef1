"""Quality, toxicity and secret classifiers on made-up documents: held-out accuracy and odd rows."""

from __future__ import annotations

import random

from gameform.llm import quality, secret_scan, toxicity

WORDS = ["anthe", "orti", "rest", "onou", "tion", "ered", "hain", "blea"]
SCHEMA = "doc_id long, text string, lang string, source string, score string"


def _texts(n, seed):
    rng = random.Random(seed)
    return rng, [[rng.choice(WORDS) + rng.choice(WORDS) for _ in range(rng.randint(20, 60))] for _ in range(n)]


def test_quality_of_unseen_documents(spark):
    rng, texts = _texts(300, 1)
    good = [i % 3 > 0 for i in range(300)]
    rows = [(i, " ".join(w if good[i] else w + "###" for w in t), "en", rng.choice("ab"), "x") for i, t in enumerate(texts)]
    rows += [(300, None, None, None, None), (301, "", "en", "a", "x"), rows[0], (None, "no id", "en", "a", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(150)] + [(9999, 0), (1, None)], "doc_id long, quality int")
    found = quality.score(docs, labels).collect()
    assert len(found) == len(rows)
    assert all(r.keep == good[r.doc_id] for r in found if r.doc_id is not None and r.doc_id < 300)
    assert all(r.keep and r.score is None for r in quality.score(docs, labels.limit(0)).collect())


def test_toxicity_chain_on_unseen_documents(spark):
    rng, texts = _texts(300, 2)
    # Two made-up words stand for the two categories; the second occurs only beside the first.
    kinds = [i % 4 for i in range(300)]
    rows = [(i, " ".join(t + ["Zurk"] * (kinds[i] > 1) + ["vomp!"] * (kinds[i] > 2)), "en", "a", "x") for i, t in enumerate(texts)]
    rows += [(300, None, None, None, None), rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(kinds[i] > 1), int(kinds[i] > 2)) for i in range(200)] + [(250, None, 1)], "doc_id long, rude int, worse int")
    found = toxicity.score(docs, labels, ["rude", "worse"]).collect()
    assert len(found) == len(rows)
    for r in found:
        kind = kinds[r.doc_id] if r.doc_id < 300 else 0
        assert (r.rude_score >= 0.5, r.worse_score >= 0.5) == (kind > 1, kind > 2)
    assert toxicity.score(docs.limit(0), labels, ["rude"]).count() == 0


def test_secrets_in_unseen_documents(spark):
    # All keys and numbers are drawn at random for this test.
    rng, texts = _texts(200, 3)
    rows, secrets = [], {}
    for i, words in enumerate(texts):
        secret = i % 2 == 0
        value = "".join(rng.choices("0123456789abcdef" if secret else "0123456789", k=24)) if i % 3 else "mail.%d@host.example.com" % (1000 + i)
        secrets[i] = secret and bool(i % 3)
        rows.append((i, " ".join([*words, "password=" + value if secrets[i] else "order " + value, *words]), "en", "src/app", "x"))
    rows += [(200, None, None, None, None), (201, "", "en", None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = secret_scan.candidates(docs)
    known = {r.doc_id: r.candidate for r in found.collect()}
    labels = spark.createDataFrame([(i, known[i], secrets[i]) for i in range(100)], "doc_id long, candidate string, is_secret boolean")
    scored = secret_scan.scan(docs, labels).collect()
    assert len(scored) == 200
    assert sum(r.is_secret == secrets[r.doc_id] for r in scored if r.doc_id >= 100) >= 97
    assert secret_scan.scan(docs.limit(0), labels).count() == 0


def test_secrets_without_digits_and_with_marks_are_candidates(spark):
    # All passwords and keys are made up for this test.
    texts = {
        "password=hunter": ["hunter"],
        "x DB_PASSWORD: pa$s!w0rd#1, y": ["pa$s!w0rd#1"],
        '{"api_key": "two words", "n": 1}': ["two words"],
        "secret_id => 'a\"b'; token:=t1": ['a"b', "t1"],
        "found QwErTyUiOpAs here": ["QwErTyUiOpAs"],
        "found 0123456789abcdef here": ["0123456789abcdef"],
        "no monkeys = here, only lower caseletterswithoutend": ["here"],
        "nothing = here": [],
    }
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, source string")
    found = {}
    for r in secret_scan.candidates(docs).orderBy("doc_id", "place").collect():
        found.setdefault(r.doc_id, []).append(r.candidate)
        assert r.before + r.candidate + r.after in list(texts)[r.doc_id]
    assert [found.get(i, []) for i in range(len(texts))] == list(texts.values())
