"""The corpus pipeline's stages on made-up documents, and the whole run on odd rows."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def _texts(df):
    return Counter(r.text or "" for r in df.collect())


def test_exact_copies_go_whether_or_not_the_rows_are_stored(spark, documents, scratch):
    documents.write.parquet(scratch + "/documents")
    stored = spark.read.parquet(scratch + "/documents")
    expected = Counter(set(_texts(documents)))
    for docs in (documents, stored, stored.union(stored)):
        kept = corpus_pipeline.drop_exact_copies(spark, docs, scratch)
        assert kept.columns == documents.columns
        assert _texts(kept) == expected


def test_one_of_near_copies_stays(spark, documents, scratch):
    kept = _texts(corpus_pipeline.keep_one_of_near_copies(spark, documents, scratch))
    # The text of 300 words, its copies and those with one to five changed words are one group.
    assert sum(n for text, n in kept.items() if len(text.split()) == 300 and text.count("changed") <= 5) == 1
    # Three null texts and an empty one link with nothing.
    assert kept["One"] == 1 and kept[""] == 4


def test_mix_does_not_depend_on_where_the_documents_are_stored(spark, documents, scratch):
    mixes = []
    for name, rows in (("a", documents), ("b", documents.orderBy("text"))):
        rows.write.parquet(f"{scratch}/{name}")
        mixes.append(_texts(corpus_pipeline.mix_sources(spark, spark.read.parquet(f"{scratch}/{name}"), scratch)))
    assert mixes[0] == mixes[1]


def test_stages_accept_an_empty_table(spark, no_documents, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, scratch).count() == 0


def test_whole_run_on_odd_rows(spark, odd):
    tokens = corpus_pipeline.run(spark, odd)
    assert tokens.count() > 0
