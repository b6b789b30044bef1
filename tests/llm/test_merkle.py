"""The hash trees against a plain computation, level by level, in Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from gameform.llm import merkle_manifest
from gameform.llm.merkle_manifest import folded, manifest, record_digest

from pyspark.sql import functions as F


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of ``leaves`` and each leaf's siblings on the way to it."""
    nodes, proofs, place = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            proofs[i] += nodes[at ^ 1 : (at ^ 1) + 1]
            place[i] = at // 2
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def record(values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_rows(docs: list[tuple]) -> dict:
    """Expected result rows of (doc_id, source, lang, n_chars, text) documents with distinct ids."""
    langs = sorted({d[2] for d in docs}, key=lambda x: (x is not None, (x or "").encode()))
    groups = {x: sorted((d for d in docs if d[2] == x), key=lambda d: d[0]) for x in langs}
    trees = {x: plain_tree([record(d) for d in rows]) for x, rows in groups.items()}
    root, above = plain_tree([trees[x][0] for x in langs])
    out = {}
    for x, upper in zip(langs, above):
        for d, proof in zip(groups[x], trees[x][1]):
            intact = zlib.crc32(str(d[0]).encode()) % 7 != 0 or d[3] is None
            out[d[0]] = (record(d), trees[x][0], root, digest("".join(proof + upper)), intact)
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, path string, digest string"


def written(spark, docs, folder: str) -> str:
    spark.createDataFrame([(*d, "t", "p", "d") for d in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2}, {"en": 300, "de": 65, None: 64, "é": 1, "": 3, "fr": 129}])
def test_proofs_equal_a_plain_computation(spark, scratch, sizes):
    docs = []
    for lang, n in sizes.items():
        for i in range(n):
            doc_id = len(docs) * 7 - 40
            docs.append((doc_id, None if i % 5 == 0 else "é:1", lang, None if i % 11 == 3 else i, [None, "", "ü\n", "word " * 3000][i % 4]))
    got = merkle_manifest.document_proofs(spark, written(spark, docs, scratch)).collect()
    expected = plain_rows(docs)
    assert len(got) == len(docs)
    for r in got:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) == expected[r.doc_id]
        assert (r.folded_root == r.root) == r.verified


def test_no_rows(spark, scratch):
    assert merkle_manifest.document_proofs(spark, written(spark, [], scratch)).collect() == []


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None), (2, "b")], "doc_id long, lang string")
    rows = rows.withColumn("digest", record_digest(F.col("doc_id"), F.col("lang")))
    found = manifest(rows, "lang", ["doc_id"], "doc_id").withColumn("back", folded(F.col("leaf"), F.col("path"))).collect()
    assert len(found) == 5
    assert {r.root for r in found} == {r.back for r in found} and len({r.root for r in found}) == 1
