"""Phrases whose words keep together, mined from a weighted de Bruijn graph of the corpus.

Edges are runs of ``LONGEST`` words, nodes the shorter runs in which two edges overlap. Only edges are counted in the
texts. An occurrence of a node goes on in one edge, unless its piece of text ends there, so the counts of all shorter runs
follow from the edges that leave a node and from the runs that ends cut short. Chains of nodes with one way in and
one way out are compacted to paths: passages that the corpus repeats as a whole.

A phrase cannot be more frequent than a pair of words in it. So a pair below the least count ends a piece like a mark does;
its words keep their counts, and the many rare runs of a corpus never become edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gameform.llm.tables import read_table
from gameform.llm.text_blocks import TextBlock, dealt, in_asked_order, key_totals, pack, part_count, read_block, text_blocks, with_answers
from gameform.llm.words import mix
from gameform.session import checkpoint

LONGEST = 4
#: Slices of a language's phrases that are ranked on their own first.
SLICES = 64

_breaks = np.zeros(256, bool)
_breaks[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_words = ~_breaks
_words[[0x20, 0x09]] = False


def _pairs(block: TextBlock, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that the next one of their piece follows, and the hash of each such pair in its language."""
    at = np.flatnonzero(~block.opens[1:])
    of = np.repeat(langs, np.diff(block.first))[at]
    left, right = block.hashes[block.tokens[at]], block.hashes[block.tokens[at + 1]]
    return at, mix(mix(left * np.uint64(3) + of) + right)


def _language_hashes(row: dict) -> np.ndarray:
    return np.array([crc32(x.encode()) for x in row["lang"]], np.uint64)


def edges(docs: DataFrame, min_count: int) -> DataFrame:
    """Counted runs from every word on (lang, phrase, n): ``LONGEST`` words, or fewer where the piece or its pairs end."""
    blocks = text_blocks(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), _words, _breaks)
    parts = part_count(blocks)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            keys, counts = np.unique(_pairs(read_block(row), _language_hashes(row))[1], return_counts=True)
            order, used = dealt((keys % np.uint64(parts)).astype(np.int64), parts)
            keys, counts = keys[order], counts[order].astype(np.int64)
            if used:
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([p for p, _, _ in used], pa.int32()), "block": pa.array([row["block"]] * len(used), pa.int64()),
                    "keys": [pack(keys[a:b]) for _, a, b in used], "counts": [pack(counts[a:b]) for _, a, b in used],
                })

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            block = read_block(row)
            at, pairs = _pairs(block, _language_hashes(row))
            keys, inverse = np.unique(pairs, return_inverse=True)
            order, _ = dealt((keys % np.uint64(parts)).astype(np.int64), parts)
            going_on = np.zeros(len(block.tokens) + LONGEST, bool)
            going_on[at] = (in_asked_order(row["pair_counts"], order) >= min_count)[inverse]
            lang = pa.array(row["lang"], pa.string()).dictionary_encode()
            columns = {"lang": np.repeat(lang.indices.to_numpy(), np.diff(block.first)), "w0": block.tokens}
            here = np.ones(len(block.tokens), bool)
            for k in range(1, LONGEST):
                here = here & going_on[k - 1 : k - 1 + len(here)]
                columns[f"w{k}"] = pa.array(np.append(block.tokens, np.zeros(k, np.int32))[k:], mask=~here)
            found = pa.table(columns).group_by(list(columns)).aggregate([([], "count_all")])
            for start in range(0, len(found), 1 << 17):
                part = found.slice(start, 1 << 17).combine_chunks()
                words = [block.words.take(part[f"w{k}"].combine_chunks()) for k in range(LONGEST)]
                # Words are stored with the space behind them.
                phrase = pc.utf8_rtrim(pc.binary_join_element_wise(*words, pa.scalar("", pa.large_string()), null_handling="skip"), " ")
                named = lang.dictionary.take(part["lang"].combine_chunks())
                yield pa.RecordBatch.from_arrays([named, phrase.cast(pa.string()), part["count_all"].combine_chunks()], ["lang", "phrase", "n"])

    answers = key_totals(blocks.mapInArrow(ask, "part int, block long, keys binary, counts binary"))
    counted = with_answers(blocks, answers, pair_counts="totals").mapInArrow(runs, "lang string, phrase string, n long")
    return checkpoint(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def _size(phrase: str = "phrase") -> Column:
    return F.regexp_count(phrase, F.lit(" ")) + 1


def nodes(counted: DataFrame) -> DataFrame:
    """Runs of one word less than an edge: (lang, phrase, n, unary), ``n`` from the edges that leave and the runs that end.

    A node is ``unary`` if each of its occurrences lies between the same two edges.
    """
    full, near = _size() == LONGEST, LONGEST - 1
    out = counted.where(full).select("lang", F.substring_index("phrase", " ", near).alias("node"), "n", F.lit("out").alias("way"))
    into = counted.where(full).select("lang", F.substring_index("phrase", " ", -near).alias("node"), "n", F.lit("in").alias("way"))
    ended = counted.where(_size() == near).select("lang", F.col("phrase").alias("node"), "n", F.lit("end").alias("way"))
    way = lambda name: F.when(F.col("way") == name, F.col("n"))
    found = out.union(into).union(ended).groupBy("lang", F.col("node").alias("phrase")).agg(
        F.sum(F.when(F.col("way") != "in", F.col("n"))).alias("n"), F.max(way("out")).alias("most_out"), F.max(way("in")).alias("most_in")
    )
    return checkpoint(found.select("lang", "phrase", "n", F.coalesce((F.col("most_out") == F.col("n")) & (F.col("most_in") == F.col("n")), F.lit(False)).alias("unary")))


def paths(counted: DataFrame, branching: DataFrame, min_count: int) -> DataFrame:
    """Edges of ``min_count`` and more, compacted over unary nodes: (lang, words, n), every edge in one path.

    Each edge points to the one before it as long as a unary node lies between; pointers double their reach every round.
    A chain has a first edge, because pieces begin somewhere.
    """
    strong = counted.where((_size() == LONGEST) & (F.col("n") >= min_count))
    inner = branching.where("unary").select("lang", F.col("phrase").alias("node"))
    into = strong.select("lang", F.substring_index("phrase", " ", 1 - LONGEST).alias("node"), F.col("phrase").alias("before"))
    chained = strong.withColumn("node", F.substring_index("phrase", " ", LONGEST - 1)).join(inner.join(into, ["lang", "node"]), ["lang", "node"], "left")
    steps = F.when(F.col("before").isNull(), 0).otherwise(1).cast("long")
    reach = checkpoint(chained.select("lang", "phrase", "n", F.coalesce("before", "phrase").alias("head"), steps.alias("steps")))
    while True:
        further = reach.where("steps > 0").select("lang", F.col("phrase").alias("head"), F.col("head").alias("next"), F.col("steps").alias("more"))
        reach = checkpoint(
            reach.join(further, ["lang", "head"], "left")
            .select("lang", "phrase", "n", F.coalesce("next", "head").alias("head"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("more").isNotNull().alias("moved"))
        )
        if reach.where("moved").isEmpty():
            break
    last = F.struct("steps", F.substring_index("phrase", " ", -1).alias("word"))
    chains = reach.groupBy("lang", "head").agg(F.first("n").alias("n"), F.array_sort(F.collect_list(last)).alias("chain"))
    return checkpoint(chains.select("lang", F.concat(F.slice(F.split("head", " "), 1, LONGEST - 1), F.col("chain.word")).alias("words"), "n"))


def _windows(passages: DataFrame, size: int, start: int, end: int) -> DataFrame:
    """Runs of ``size`` words in every path, leaving out the first ``start`` and the last ``end`` of them."""
    last = F.size("words") - size + 1 - end
    places = F.when(last > start, F.sequence(F.lit(start + 1), last)).otherwise(F.array().cast("array<int>"))
    return passages.select("lang", F.explode(places).alias("at"), "words", "n").select("lang", F.array_join(F.slice("words", F.col("at"), F.lit(size)), " ").alias("phrase"), "n")


def phrase_counts(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Runs of 1 to ``LONGEST`` words that occur ``min_count`` times or more (lang, phrase, n), the paths, and words per language."""
    counted = edges(docs, min_count)
    flow = nodes(counted)
    passages = paths(counted, flow, min_count)
    # A run inside a path occurs as often as the path does; the others' counts are their nodes' flow.
    found = _windows(passages, LONGEST, 0, 0).union(_windows(passages, LONGEST - 1, 1, 1))
    found = found.union(flow.where("not unary").select("lang", "phrase", "n"))
    shorter = flow.select("lang", "phrase", "n")
    for size in range(LONGEST - 2, 0, -1):
        ended = counted.where(_size() == size)
        shorter = shorter.withColumn("phrase", F.substring_index("phrase", " ", size)).union(ended)
        shorter = checkpoint(shorter.groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
        found = found.union(shorter)
    total = shorter.groupBy("lang").agg(F.sum("n").alias("words"))
    return checkpoint(found.where(F.col("n") >= min_count)), passages, total


def collocations(docs: DataFrame, min_count: int = 30, contained: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``LONGEST`` words of every language, by how rarely their parts occur without each other.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty). Texts have A-Z lowered and are cut at sentence marks and
    line breaks into pieces, and those at blanks into words. A phrase of count ``a`` is cut after its first k words into
    parts of counts ``l`` and ``r``; its ``score`` is the least of 2,000,000 * a / (l + r), rounded down, over all cuts, the
    first of equal ones. A phrase inside a longer one with at least ``contained`` percent of its count is left out.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``, by falling
    score and count and then by phrase. Repeated rows count as often as they occur. Languages without such phrases, and
    empty tables, give no rows.
    """
    counts, _, total = phrase_counts(docs, min_count)
    phrases = counts.where("phrase like '% %'").withColumnRenamed("n", "a")
    size = _size()
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring(phrase, length(substring_index(phrase, ' ', k)) + 2)")})
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("cast(2000000 as decimal(38, 0)) * cast(a as decimal(18, 0)) div (cast(l as decimal(18, 0)) + cast(r as decimal(18, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    words = F.split("phrase", " ")
    spans = F.expr(f"filter(flatten(transform(sequence(2, {LONGEST - 1}), s -> transform(sequence(1, {LONGEST - 1}), i -> struct(i, s)))), x -> x.i + x.s - 1 <= size(words) and x.s < size(words))")
    inside = phrases.withColumn("words", words).where(F.size("words") > 2).select("lang", "words", "a", F.explode(spans).alias("span"))
    inside = inside.groupBy("lang", F.expr("array_join(slice(words, span.i, span.s), ' ')").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < contained * F.col("a"), F.lit(True)))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(SLICES)).alias("slice"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return kept.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 tightest phrases of every language of the documents."""
    return collocations(read_table(spark, source_dir, "documents"))
