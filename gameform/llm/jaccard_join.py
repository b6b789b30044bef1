"""Exact word-shingle Jaccard join of all documents, answered as connected groups.

Every text is the set of its distinct word runs. Two texts link when their sets' Jaccard similarity reaches a
percentage. The join indexes the rarest runs of each set (no pair above the limit can avoid sharing one of them) and
uses what sets have in common to skip work:

* Equal sets are one set with several documents.
* Index lists are ordered by the run's position in its set. The set at the head of a list is its hub. All others are
  compared with the hub alone: a set that links with the hub takes over the hub's answers, so the members of a large
  group of near copies are never compared with each other.
* Sets which the hub did not answer for are then compared with the rest of the list. The list is cut into blocks by
  set size and position, and blocks whose positions rule out enough common runs are skipped.

Nothing is capped: every pair that could link and is not yet connected is compared on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.llm.tables import connected_groups, possible, read_table
from gameform.llm.words import NOT_SPACE, mix, shingle_sets, text_words
from gameform.session import checkpoint

SKETCH_BITS = 22
_PARTS = 8


def _set_key(runs: np.ndarray) -> int:
    return int(mix(runs + np.uint64(len(runs))).sum(dtype=np.uint64).astype(np.int64)) if len(runs) else 0


def _packed(counts: np.ndarray) -> list[dict]:
    return [{"part": i, "counts": pa.compress(x.tobytes(), "zstd", asbytes=True)} for i, x in enumerate(np.split(counts, _PARTS))]


def run_frequencies(texts: DataFrame, size: int, bits: int = SKETCH_BITS) -> np.ndarray:
    """How many sets hold the runs of each hash bucket, up to 65,535: ``2**bits`` numbers, whatever the input's size.

    Tasks count on their own; their packed counts are added up in two steps, each bucket range apart.
    """
    schema = pa.schema([("part", pa.int32()), ("counts", pa.binary())])
    step = (1 << bits) // _PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for words in text_words(batch.column(0), NOT_SPACE):
                sets = list(shingle_sets(words, size))
                np.add.at(counts, (np.concatenate(sets) >> np.uint64(64 - bits)).astype(np.int64), np.uint32(1))
        yield pa.RecordBatch.from_pylist(_packed(np.minimum(counts, 65535).astype(np.uint16)), schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                got = np.frombuffer(pa.decompress(row["counts"], 2 * step, "zstd"), np.uint16)
                sums[row["part"]] = sums.get(row["part"], 0) + got.astype(np.uint32)
        rows = [{"part": k, "counts": pa.compress(np.minimum(v, 65535).astype(np.uint16).tobytes(), "zstd", asbytes=True)} for k, v in sums.items()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = "part int, counts binary"
    parts = texts.mapInArrow(count, ddl)
    parts = parts.repartition("part", F.floor(F.rand(1) * 64)).mapInArrow(add, ddl)
    out = np.zeros(1 << bits, np.uint16)
    for row in parts.repartition("part").mapInArrow(add, ddl).collect():
        out[row.part * step : (row.part + 1) * step] = np.frombuffer(pa.decompress(row.counts, 2 * step, "zstd"), np.uint16)
    return out


def _needed(n: Column, m: Column, percent: int) -> Column:
    """Smallest number of common runs with which sets of ``n`` and ``m`` runs link."""
    return F.ceil(percent * (n + m) / F.lit(100 + percent))


def _possible(percent: int) -> Column:
    """Whether two list entries (n, pos) and (m, at) leave room for enough common runs."""
    n, m = F.col("n"), F.col("m")
    return F.least(n - F.col("pos"), m - F.col("at")) >= _needed(n, m, percent)


def _promising(pairs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose rarest runs leave a link possible.

    Of K common runs, the c-th in rarity has at most c - 1 + n - K runs of its set before it. So a pair that links has a
    known number of common runs among the rarest ones of both sets. Texts that share only a passage fail here.
    """
    side = lambda key, n, head: distinct.select(F.col("set_key").alias(key), F.col("n").alias(n), F.col("head").alias(head))
    needed = _needed(F.col("n"), F.col("m"), percent)
    least = F.least(F.size("x") - F.col("n") + needed, F.size("y") - F.col("m") + needed)
    found = pairs.join(side("a", "n", "x"), "a").join(side("b", "m", "y"), "b")
    return checkpoint(found.where(F.size(F.array_intersect("x", "y")) >= least).select("a", "b"))


def _linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose whole sets reach the similarity. Only texts of these pairs are read again."""
    keys = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    wanted = checkpoint(sets.join(keys, "set_key", "left_semi").select("text_key").distinct())

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_words(batch.column(0), NOT_SPACE):
                found = list(shingle_sets(words, size))
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])])
                values = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_key(x) for x in found], pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)],
                    ["key", "runs"],
                )

    found = (
        possible(texts.withColumn("text_key", F.xxhash64("text")), "text_key", wanted).where("marked").join(wanted, "text_key", "left_semi")
        .select("text").mapInArrow(runs, "key long, runs array<long>")
    )
    found = checkpoint(found.dropDuplicates(["key"]))
    common = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(found.select(F.col("key").alias("a"), F.col("runs").alias("x")), "a")
        .join(found.select(F.col("key").alias("b"), F.col("runs").alias("y")), "b")
        .where(100 * common >= percent * (F.size("x") + F.size("y") - common))
        .select("a", "b")
    )


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """Connected groups of documents whose sets of ``size``-word runs have a Jaccard similarity of ``percent`` or more.

    Words are parted by ASCII white space and compared with A-Z lowered. A text of fewer words is one run; a null or
    wordless text has no run and links with nothing. Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id of the row's group (its own id if it is alone). Repeated rows are rows like any
    other. Null ids are never a group's id unless the group has no other.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = docs.select("text").where("text is not null")
    frequencies = docs.sparkSession.sparkContext.broadcast(run_frequencies(texts, size))
    shift = np.uint64(64 - SKETCH_BITS)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for words in text_words(batch.column(2), NOT_SPACE):
                keys, sizes, heads = [], [], []
                for runs in shingle_sets(words, size):
                    n = len(runs)
                    order = np.lexsort((runs, frequencies.value[(runs >> shift).astype(np.int64)]))
                    keys.append(_set_key(runs))
                    sizes.append(n)
                    heads.append(runs[order[: n - (percent * n + 99) // 100 + 1]] if n else runs)
                bounds = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in heads])]), pa.int32())
                part = batch.slice(row, len(keys))
                row += len(keys)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()),
                     pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(heads).view(np.int64)))],
                    ["doc_id", "text_key", "set_key", "n", "head"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sets = checkpoint(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        .mapInArrow(rarest, f"doc_id {id_type}, text_key long, set_key long, n int, head array<long>")
    )
    distinct = checkpoint(sets.where("n > 0").dropDuplicates(["set_key"]).select("set_key", "n", "head"))
    entries = distinct.select("set_key", "n", F.posexplode("head").alias("pos", "run"))
    lists = entries.groupBy("run").agg(F.min(F.struct("pos", "set_key", "n")).alias("hub"), F.count("*").alias("length"))
    lists = checkpoint(lists.where("length > 1").select("run", F.col("hub.pos").alias("at"), F.col("hub.set_key").alias("hub"), F.col("hub.n").alias("m")))
    index = checkpoint(entries.join(lists, "run"))

    pairs = index.where("set_key != hub").where(_possible(percent))
    pairs = pairs.select(F.greatest("set_key", "hub").alias("a"), F.least("set_key", "hub").alias("b")).distinct()
    links = checkpoint(_linked(_promising(pairs, distinct, percent), sets, texts, size, percent))
    roots = connected_groups(links)

    root_of = lambda key, name: roots.select(F.col("key").alias(key), F.col("root").alias(name))
    placed = checkpoint(
        index.join(root_of("set_key", "root"), "set_key", "left").join(root_of("hub", "hub_root"), "hub", "left")
        .select("run", "set_key", "n", "pos", "hub", F.coalesce("root", "set_key").alias("root"), F.coalesce("hub_root", "hub").alias("hub_root"),
                F.floor(F.log2("n")).cast("int").alias("size_block"), F.floor(F.log2(F.col("pos") + 1)).cast("int").alias("pos_block"))
    )
    # A partner of n runs has between n * percent / 100 and n * 100 / percent runs, and so one of few size blocks; the
    # largest position at which it can still share enough follows from the block's largest size.
    apart = placed.where("root != hub_root").select("run", F.col("set_key").alias("other"), F.col("n").alias("m"), F.col("pos").alias("at"), F.col("root").alias("other_root"), F.col("hub").alias("other_hub"))
    apart = apart.withColumn("size_block", F.explode(F.sequence(F.floor(F.log2(F.col("m") * percent / 100)), F.floor(F.log2(F.col("m") * 100 / percent))).cast("array<int>")))
    furthest = F.pow(2.0, F.col("size_block") + 1) * 100 / (100 + percent) - F.col("m") * percent / (100 + percent)
    apart = apart.withColumn("pos_block", F.explode(F.sequence(F.lit(0), F.floor(F.log2(F.greatest(furthest, F.lit(0.0)) + 1)).cast("int"))))
    rest = (
        apart.join(placed, ["run", "size_block", "pos_block"])
        .where("root != other_root and other != hub and set_key != other_hub").where(_possible(percent))
        .select(F.greatest("set_key", "other").alias("a"), F.least("set_key", "other").alias("b")).distinct()
    )
    rest = _promising(rest, distinct, percent)
    if not rest.isEmpty():
        roots = connected_groups(links.union(_linked(rest, sets, texts, size, percent)))

    members = sets.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).join(roots.withColumnRenamed("key", "set_key"), "set_key")
    smallest = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = members.select("set_key", "root").join(smallest, "root").select("set_key", "component_id")
    alone = sets.where("n > 0").groupBy("set_key").agg(F.min("doc_id").alias("component_id")).join(roots, F.col("set_key") == F.col("key"), "left_anti")
    of_set = checkpoint(grouped.union(alone))
    return sets.join(of_set, "set_key", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of every document under 90 % similarity of three-word runs."""
    return similar_groups(read_table(spark, source_dir, "documents"))
