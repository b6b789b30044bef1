"""Source mixing, license scan and vector search."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gameform.llm import license_scan, mixing, vector_search
from gameform.llm.license_templates import NOTICES, PHRASES


def test_mix_meets_capped_targets(documents, no_documents, odd_documents):
    mix = lambda docs: mixing.mix(docs, mixing.word_count(F.col("text")))
    found = mix(documents).collect()
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((r[0], len((r[1] or "").split())) for r in odd_documents)
    taken, target, total = defaultdict(int), {}, sum(r["size"] for r in found)
    for r in found:
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2 and r.target <= 2 * r.source_size + 1e-6
    assert sum(target.values()) == pytest.approx(1.5 * total)
    longest = max(r["size"] for r in found)
    assert all(abs(taken[s] - target[s]) <= longest / 2 + 1 for s in target)
    assert Counter(map(tuple, found)) == Counter(map(tuple, mix(documents).collect()))
    assert mix(no_documents).count() == 0


def test_excess_is_shared_again_by_weight(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0)], "source string, size long, weight double")
    found = {r.source: r.target for r in mixing.capped_shares(sources, 200.0, 2.0).collect()}
    assert found == pytest.approx({"a": 20.0, "b": 120.0, "c": 60.0})


def test_license_spans(spark):
    permission = next(text for name, _, text in NOTICES if name == "mit-permission").split()
    rows = [
        (1, "x MIT  License, y the mit-license"), (2, "General public. license"), (3, "general license public"), (4, None),
        (5, "start " + " ".join(permission[:30] + ["added"] + permission[30:]) + " end"), (6, "mit license " * 3000),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts, spans = license_scan.scan(docs, [(p, label, p) for p, label in PHRASES.items()] + NOTICES)
    found = defaultdict(list)
    for r in spans.join(texts, "row").collect():
        found[r.doc_id, r.template].append(r.first_word)
    assert sorted(found[1, "mit license"]) == [1, 5]
    assert found[2, "general public license"] == [0]
    assert len(found[6, "mit license"]) == 3000
    assert found[5, "mit-permission"] == [1] and (3, "general public license") not in found
    assert texts.count() == len(rows)


def test_changed_notices_keep_their_label(spark):
    header = re.findall("[A-Za-z0-9]+", next(text for name, _, text in NOTICES if name == "apache-2.0-header"))
    changed = ["other" if i % 12 == 6 else word for i, word in enumerate(header)]
    cases = {
        "Licensed under the CC BY 4.0": {"cc-by"}, "licensed under CC BY-NC 4.0 .": {"cc-by-nc"}, "Licensed under CC BY 4.0": {"cc-by"},
        " ".join(changed): {"apache"}, "under the the under by 4 licensed": set(), " ".join(header[:30]): {"apache"}, "": set(),
        "released under the city license": set(), "this work is under the law, version 3 of it": set(),
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    texts, spans = license_scan.scan(docs, NOTICES)
    found = defaultdict(set)
    for r in spans.join(texts, "row").collect():
        assert 0 < r.coverage <= 1 and r.first_word <= r.last_word < r.n_words
        found[r.doc_id].add(r.label)
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_license_phrases_of_a_table_equal_a_plain_search(spark, tmp_path):
    texts = ["The MIT license. mit LICENSE", None, "", "apache license general public license apache", "mit\u00a0license mit-license", "general public", "mit license " * 500]
    rows = [(i, text) for i, text in enumerate(texts)] + [(0, texts[0]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in at]
        expected.append((doc_id, len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))))
    found = license_scan.document_licenses(spark, str(tmp_path)).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert all(x.count() == 0 for x in license_scan.scan(docs.limit(0), NOTICES))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    # Lengths differ, a fifth of the rows share one vector, and some rows hold no usable vector.
    x = (centres[rng.integers(20, size=3000)] + 0.4 * rng.normal(size=(3000, 16))) * rng.uniform(0.8, 1.2, (3000, 1))
    x[::5] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(3000, None), (3001, [0.0] * 16), (3002, [None] * 16), (3003, [float("nan")] * 16), (3004, []), (3005, [9.0]), rows[7]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vector_search.nearest(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 3000, 20):
        scores = x @ x[query]
        scores[query] = -np.inf
        ids = [i for i, _ in found[query]]
        assert len(set(ids)) == 20 and query not in ids
        assert [s for _, s in found[query]] == pytest.approx(scores[ids].tolist())
        hits += int((scores[ids] >= np.sort(scores)[-20] - 1e-9).sum())
    assert len(found) == 150 and hits / 3000 >= 0.9
    assert vector_search.nearest(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_nearest_vectors_spread_over_many_lists(spark):
    # Without clusters, the neighbours of a vector are scattered over a large part of the lists.
    x = np.random.default_rng(4).normal(size=(60_000, 48)).astype("float32")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(x)}))
    found = vector_search.nearest(vectors, F.col("vec_id") % 200 == 0).toPandas().groupby("query_id")["vec_id"].agg(set)
    hits = 0
    for query in range(0, len(x), 200):
        scores = x @ x[query]
        scores[query] = -np.inf
        hits += len(found[query] & set(np.argpartition(-scores, 20)[:20].tolist()))
    assert hits / (20 * len(found)) >= 0.9


def test_visited_lists_follow_the_distance_ratio(spark, monkeypatch):
    # Tight clusters: the lists near a query hold its neighbours. The small sample leaves part of the splitting to tasks.
    monkeypatch.setattr(vector_search, "SAMPLE", 500)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(100, 32))[rng.integers(100, size=20_000)] + 0.3 * rng.normal(size=(20_000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame(pa.table({"node": np.arange(len(x)), "vector": list(x)}))
    centres = vector_search._centres(vectors, len(x), lambda part: part)
    assert 64 < len(centres) <= 128 and np.isfinite(centres).all()
    graph = vector_search.CentreGraph(centres)
    lists = graph.search(x, 1)[0][:, 0]
    probes = np.arange(0, len(x), 100)
    scores = x[probes] @ x.T
    scores[np.arange(len(probes)), probes] = -np.inf
    top = np.argpartition(-scores, 20, 1)[:, :20]
    answers = pa.table({"asked": np.repeat(probes, 20), "node": top.ravel(), "list": lists[top.ravel()]})
    most, ratio = vector_search._selection(graph, x[probes], probes, answers)
    found, distances = graph.search(x[probes], most)
    visited = vector_search._further(distances) <= ratio
    met = [np.isin(lists[t], f[v]).sum() for t, f, v in zip(top, found, visited)]
    assert sum(met) >= vector_search.RECALL * top.size
    compared = sum(np.isin(lists, f[v]).sum() for f, v in zip(found, visited))
    assert compared < 0.2 * len(x) * len(probes)


def test_repeated_rows_take_no_places_of_equal_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40)] * 2 + [(i, [0.5, 0.5]) for i in range(40, 80)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors, F.col("vec_id") == 0, k=10).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 11))
