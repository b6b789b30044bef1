"""Exact copies and near copies against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from gameform.llm import exact_dedup, jaccard_join


def test_exact_copies_keep_the_largest_id(documents, odd_documents):
    groups = defaultdict(list)
    for row in odd_documents:
        groups[row[1] or ""].append(row[0])
    expected = Counter()
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), i == keep) for i in ids)
    found = exact_dedup.copies(documents).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == expected


def test_texts_alike_in_length_and_beginning_are_told_apart(spark):
    start = "same " * 40
    docs = spark.createDataFrame([(1, start + "a"), (2, start + "b"), (3, start + "a")], "doc_id long, text string")
    found = {r.doc_id: r for r in exact_dedup.copies(docs).collect()}
    assert {i: r.keep_id for i, r in found.items()} == {1: 3, 2: 2, 3: 3}
    assert found[1].full_hash == hashlib.sha256((start + "a").encode()).hexdigest()


def test_every_row_keeps_its_digest(documents, odd_documents, spark, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    digest = {text: hashlib.sha256((text or "").encode()).hexdigest() for text in {row[1] for row in odd_documents}}
    ids = defaultdict(list)
    for row in odd_documents:
        ids[digest[row[1]]].append(row[0])
    keep = {d: max((i for i in members if i is not None), default=None) for d, members in ids.items()}
    expected = Counter((row[0], keep[d], len(ids[d]), row[0] == keep[d], d) for row in odd_documents for d in [digest[row[1]]])
    assert Counter(tuple(r) for r in exact_dedup.exact_copies(spark, str(tmp_path)).collect()) == expected


def _groups_by_brute_force(rows, size, percent):
    sets = []
    for row in rows:
        words = (row[1] or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                root[find(a)] = find(b)
    members = defaultdict(list)
    for i in range(len(rows)):
        members[find(i)].append(rows[i][0])
    smallest = {k: min((i for i in v if i is not None), default=None) for k, v in members.items()}
    return Counter((rows[i][0], len(sets[i]), smallest[find(i)]) for i in range(len(rows)))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(documents, odd_documents, size, percent):
    found = jaccard_join.similar_groups(documents, size=size, percent=percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == _groups_by_brute_force(odd_documents, size, percent)


def test_empty_tables(no_documents):
    assert exact_dedup.copies(no_documents).count() == 0
    assert jaccard_join.similar_groups(no_documents).count() == 0
