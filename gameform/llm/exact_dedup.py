"""Exact deduplication by progressive refinement.

Most texts are told apart by cheap properties: first their length, then a hash of their beginning. Only texts that
still share both with another one are read in full and hashed whole. All counting is done on narrow rows with partial
aggregation, so a text with any number of copies is no larger group than its count. No text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.llm.tables import possible, read_table
from gameform.session import checkpoint

PREFIX_CHARS = 64
_ROUGH = ["n_bytes", "start_hash"]


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row to keep for every row of ``docs``: of equal texts, the one with the largest id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``start_hash``, ``full_hash`` (null where the first two
    already tell the text from all others), ``keep_id``, ``group_size`` and ``kept``. A null text equals an empty one.
    Rows that repeat both id and text count as copies; each of them is marked kept if its id is. A null id is kept
    only where all ids of its group are null.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    docs = docs.withColumns({"n_bytes": F.octet_length("text"), "start_hash": F.xxhash64(F.substring("text", 1, PREFIX_CHARS))})
    narrow = checkpoint(docs.select(_ROUGH))

    lengths = narrow.groupBy("n_bytes").count().where("count > 1").select("n_bytes")
    starts = narrow.join(lengths, "n_bytes", "left_semi").groupBy(_ROUGH).count().where("count > 1")
    both = F.struct(*_ROUGH).alias("rough")
    # A text that is marked by chance is hashed as well and then found to be alone.
    marked = possible(docs.withColumn("rough", both), "rough", checkpoint(starts.select(both)))
    rows = checkpoint(marked.select("doc_id", *_ROUGH, F.when(F.col("marked"), F.sha2("text", 256)).alias("full_hash")))

    hashed = rows.where("full_hash is not null")
    groups = hashed.groupBy("full_hash").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    settled = rows.where("full_hash is null").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    compared = hashed.join(checkpoint(groups), "full_hash").select(settled.columns)
    return settled.union(compared).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and its text's SHA-256."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    # The digest travels as part of the id. Equal texts have equal ones, so the document's own id still decides.
    row = F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    found = copies(docs.select(row.alias("row"), "text"), id_col="row")
    return found.select("doc_id.doc_id", F.col("keep_id.doc_id").alias("keep_id"), "group_size", "kept", "doc_id.text_sha256")
