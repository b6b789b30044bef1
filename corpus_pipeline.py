"""Preparation of a training corpus: from raw documents to token ids.

Rejects poor documents, drops exact copies, keeps one document of each group of near copies, mixes the sources to
target weights and encodes the result. ``run`` applies the stages to the ``documents`` table of a data folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.llm import byte_bpe, exact_dedup, jaccard_join, mixing, quality
from gameform.llm.tables import read_table, without
from gameform.session import checkpoint, run_dir, stored_result

#: Documents are near copies if their runs of so many words are alike to this percentage.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document as one struct ``doc`` with a key ``row``, so that repeated and null ids stay apart.

    The key is the row's place in the Parquet files that ``docs`` was read from, so the texts need not be stored again. It
    differs between copies of a table, so it decides only between equal documents. Rows that come from no file are stored
    first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    try:
        return docs.select(place.alias("row"), F.struct("*").alias("doc"))
    except AnalysisException:
        return checkpoint(docs).select(place.alias("row"), F.struct("*").alias("doc"))


def _content() -> Column:
    """The id and a hash of what the stages read: the same wherever the document is stored."""
    return F.struct(F.col("doc.doc_id").alias("doc_id"), F.xxhash64("doc.text", "doc.lang", "doc.source").alias("content"))


def _id() -> Column:
    """Orders documents by id, those of equal ids by content, and only equal ones by row."""
    return F.struct(_content().alias("content"), "row")


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    rows = _numbered(docs)

    def poor() -> DataFrame:
        labels = read_table(spark, sf_dir, "labels").select(F.col("doc_id").alias("label_id"), "quality")
        labels = rows.select("row", "doc.doc_id").join(labels, F.col("doc_id") == F.col("label_id"))
        labels = labels.select(F.col("row").alias("doc_id"), "quality")
        scores = quality.score(rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.lang", "doc.source"), labels)
        return scores.where("not keep").select(F.col("doc_id").alias("row"))

    return without(rows, "row", stored_result(spark, poor)).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id."""
    rows = _numbered(docs)
    copies = stored_result(spark, lambda: exact_dedup.copies(rows.select(_id().alias("doc_id"), "doc.text")).where("not kept").select("doc_id.row"))
    return without(rows, "row", copies).select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    rows = _numbered(docs)

    def others() -> DataFrame:
        found = jaccard_join.similar_groups(rows.select(_id().alias("doc_id"), "doc.text"), size=NEAR_WORDS, percent=NEAR_PERCENT)
        return found.where("doc_id != component_id").select("doc_id.row")

    return without(rows, "row", stored_result(spark, others)).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    rows = _numbered(docs)

    def taken() -> DataFrame:
        drawn = rows.select(F.col("row").alias("doc_id"), "doc.source", "doc.text", _content().alias("content"))
        mixed = mixing.mix(drawn, mixing.word_count(F.col("text")), drawn_by="content")
        return mixed.select(F.col("doc_id").alias("row"), "copies")

    copies = stored_result(spark, taken)
    most = copies.agg(F.max("copies")).first()[0] or 0
    # One round for every time that a document can be taken; each leaves out those taken less often.
    rounds = [without(rows, "row", copies.where(F.col("copies") < n).select("row")) for n in range(1, most + 1)]
    return reduce(DataFrame.union, rounds).select("doc.*") if rounds else docs.limit(0)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return byte_bpe.encoded(docs)


STAGES = [
    ("quality classifier", reject_poor_documents),
    ("exact dedup", drop_exact_copies),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order; each one's result is written to the shared folder and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
