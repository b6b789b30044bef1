"""License scan by diagonal voting.

All runs of consecutive words of a text are hashed and joined to the places where the same run stands in a license
template. A hit at word ``at`` of the text and word ``place`` of the template votes for the diagonal ``at - place``,
the word at which the whole template would begin. Neighbouring diagonals, which inserted or missing words part, are
merged. A span counts if the runs found in it cover the template but for one word in ten, and if it holds as few other
words; short phrases have to stand as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gameform.llm.license_templates import NOTICES, PHRASES
from gameform.llm.tables import read_table
from gameform.llm.words import ALPHANUMERIC, shingles, text_words
from gameform.session import checkpoint

#: Words of a run. Notices of up to ``SHORT`` words have runs of two, so that one changed word leaves most of them.
LONGEST_RUN, SHORT = 4, 12
_FILTER_BITS = 20


def template_runs(templates: list[tuple[str, str, str]]) -> list[dict]:
    """Hash and place of every run of each template (name, label, text), with the template's number of words and run size."""
    rows = []
    for name, label, text in templates:
        (words,) = text_words(pa.array([text]), ALPHANUMERIC)
        length = len(words.starts)
        size = length if length <= LONGEST_RUN else 2 if length <= SHORT else LONGEST_RUN
        found, _ = shingles(words, size)
        rows += [
            {"run": int(h), "place": i, "template": name, "label": label, "length": length, "size": size}
            for i, h in enumerate(found.view(np.int64))
        ]
    return rows


def scan(docs: DataFrame, templates: list[tuple[str, str, str]], id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Texts and the template spans in them.

    Returns (texts, spans). ``texts`` has one row per input row: ``row`` (a key of this scan), ``doc_id``, ``n_words``.
    ``spans`` has one row per occurrence: ``row``, ``template``, ``label``, ``first_word``, ``last_word`` (from 0) and
    ``coverage``, the share of the template's words found. Of templates found in the very same words only the closest
    count, and all of equally close ones. Null and empty texts have no words and no spans, and an empty table gives two
    empty ones. Repeated rows and ids are rows like any other. The templates are the only data sent to every task.

    Tasks pass on only runs that pass a fixed-size bit filter of the template hashes; the join decides.
    """
    runs = template_runs(templates)
    sizes = sorted({r["size"] for r in runs})
    listed = np.zeros(1 << _FILTER_BITS, bool)
    listed[[r["run"] & (1 << _FILTER_BITS) - 1 for r in runs]] = True
    id_type = docs.schema[id_col].dataType.simpleString()

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for words in text_words(batch.column(2), ALPHANUMERIC):
                n = len(words.first) - 1
                text, at, run = [], [], []
                for size in sizes:
                    found, bounds = shingles(words, size)
                    kept = np.flatnonzero(listed[(found & np.uint64(len(listed) - 1)).astype(np.int64)])
                    of = np.searchsorted(bounds, kept, "right") - 1
                    text.append(of)
                    at.append(kept - bounds[of])
                    run.append(found[kept])
                of = np.concatenate(text)
                order = np.argsort(of, kind="stable")
                structs = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(run)[order].view(np.int64)), pa.array(np.concatenate(at)[order])], ["run", "at"]
                )
                bounds = pa.array(np.searchsorted(of[order], np.arange(n + 1)), pa.int32())
                part = batch.slice(start, n)
                start += n
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(bounds, structs)],
                    ["row", "doc_id", "n_words", "hits"],
                )

    texts = checkpoint(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text_col)
        .mapInArrow(hits, f"row long, doc_id {id_type}, n_words long, hits array<struct<run: long, at: long>>")
    )
    places = docs.sparkSession.createDataFrame(runs, "run long, place long, template string, label string, length long, size long")
    votes = texts.select("row", F.inline("hits")).join(F.broadcast(places), "run")
    template = ["row", "template", "label", "length", "size"]
    diagonals = votes.groupBy(*template, (F.col("at") - F.col("place")).alias("diagonal")).agg(F.collect_set("place").alias("places"))
    changed = F.when(F.col("length") <= LONGEST_RUN, 0).otherwise(F.greatest(F.lit(1), F.floor(F.col("length") / 10)))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) <= changed
    merged = (
        diagonals.withColumn("new", F.when(apart, 0).otherwise(1)).withColumn("span", F.sum("new").over(order))
        .groupBy(*template, "span")
        .agg(
            F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
            F.max(F.col("diagonal") + F.array_max("places") + F.col("size") - 1).alias("last_word"),
            F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
        )
    )
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("size") - 1))))
    spans = merged.withColumn("found", F.size(covered)).withColumns({
        "missing": F.col("length") - F.col("found"), "added": F.col("last_word") - F.col("first_word") + 1 - F.col("found"),
    })
    spans = spans.where(F.greatest("missing", "added") <= changed).withColumn("differences", F.col("missing") + F.col("added"))
    closest = F.min("differences").over(Window.partitionBy("row", "first_word", "last_word"))
    spans = spans.withColumn("closest", closest).where("differences = closest")
    return texts.drop("hits"), spans.select("row", "template", "label", "first_word", "last_word", (F.col("found") / F.col("length")).alias("coverage"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices of every document: places of the phrases, and the labels of both."""
    phrases = [(text, label, text) for text, label in PHRASES.items()]
    texts, spans = scan(read_table(spark, source_dir, "documents"), phrases + NOTICES)
    is_phrase = F.col("template").isin(*PHRASES)
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = spans.groupBy("row").agg(
        F.count_if(is_phrase).alias("n_base"),
        F.min(F.when(is_phrase, F.col("first_word"))).alias("first_word"),
        F.max(F.when(is_phrase, F.col("first_word"))).alias("last_word"),
        joined(F.collect_set(F.when(is_phrase, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    return texts.join(found, "row", "left").drop("row").na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
