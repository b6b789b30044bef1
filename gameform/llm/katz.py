"""Log-probability of texts under a word-pair model with Katz backoff.

Seen pairs lose a part of their count, estimated by Good-Turing from the number of pairs seen once, twice and so on. What
a word's successors lose goes to the words never seen behind it, in proportion to their own probability: the backoff
weight is the lost share over the share of words that are left, so the probabilities behind every word add up to one.
Single words are discounted likewise in favour of one unknown word.

The counts lie in tables parted by hash. Blocks of texts ask for the counts of their own words and pairs, so nothing
that grows with the corpus is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.llm.tables import read_table
from gameform.llm.text_blocks import TextBlock, add_up, dealt, in_asked_order, key_totals, pack, part_count, read_block, text_blocks, unpack, with_answers
from gameform.llm.words import NOT_SPACE, mix
from gameform.session import checkpoint

#: Counts above this one lose as much as it does.
DISCOUNTED = 5
#: Occurrences of a word from which its successors are spread over several parts.
SPREAD = 1 << 20
_END, _START = np.uint64(1), np.uint64(2)


def losses(spectrum: Sequence[int]) -> np.ndarray:
    """What a count of 0, 1, ... ``DISCOUNTED`` loses by Good-Turing, from the number of counts of 0, 1, ... and one more.

    Where that estimate is no loss or a total one, as in small or much copied corpora, an absolute discount takes its place.
    """
    n = [float(x) for x in spectrum]
    plain = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    kept = [(r + 1) * n[r + 1] / n[r] if n[r] else 0.0 for r in range(1, DISCOUNTED + 1)]
    return np.array([0.0, *[r - k if 0 < k < r else plain for r, k in enumerate(kept, 1)]])


class WordModel:
    """Probabilities of single words by their training count; a count of 0 stands for the unknown word."""

    def __init__(self, tokens: int, spectrum: Sequence[int]):
        self.tokens, self.distinct = tokens, int(sum(spectrum[1:]))
        self.losses = losses(spectrum)
        lost = self.losses[1:] @ np.array(spectrum[1 : DISCOUNTED + 1], float) + self.losses[-1] * sum(spectrum[DISCOUNTED + 1 :])
        self.unknown = lost / tokens if tokens else 1.0

    def probability(self, counts: np.ndarray) -> np.ndarray:
        known = (counts - self.losses[np.minimum(counts, DISCOUNTED)]) / max(self.tokens, 1)
        return np.where(counts > 0, known, self.unknown)


def _sequence(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word and each text's end with what stands before it: text, context and word numbers, and hashes by number."""
    end, start = len(block.hashes), len(block.hashes) + 1
    words = np.insert(block.tokens, block.first[1:], end).astype(np.int64)
    contexts = np.insert(block.tokens, block.first[:-1], start).astype(np.int64)
    of = np.repeat(np.arange(len(block.first) - 1), np.diff(block.first) + 1)
    return of, contexts, words, np.append(block.hashes, [_END, _START])


def _word_order(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, list]:
    """Words and the end, dealt to their parts."""
    return dealt((hashes[:-1] % np.uint64(parts)).astype(np.int64), parts)


def _pair_keys(contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of contexts and of pairs, by the numbers that their words have in the corpus."""
    hashes = mix(contexts.view(np.uint64))
    return hashes, mix(hashes + words.view(np.uint64))


class _Counted:
    """A block's tokens with the corpus counts of their words, and its distinct pairs of words."""

    def __init__(self, row: dict, parts: int):
        self.of, contexts, words, hashes = _sequence(read_block(row))
        order = _word_order(hashes, parts)[0]
        counts = in_asked_order(row["word_counts"], order)
        # Every text has one start and one end, so both are equally frequent. No word has a number below zero.
        self.counts, self.numbers = np.append(counts, counts[-1]), np.append(in_asked_order(row["word_numbers"], order), -1)
        self.known, self.before, self.contexts = self.counts[words], self.counts[contexts], contexts
        pairs, self.inverse = np.unique(contexts * len(hashes) + words, return_inverse=True)
        self.context, self.word = np.divmod(pairs, len(hashes))
        hashed, keys = _pair_keys(self.numbers[self.context], self.numbers[self.word])
        # The successors of a frequent context are spread over several parts.
        part = (hashed + keys % (1 + self.counts[self.context] // SPREAD).astype(np.uint64)) % np.uint64(parts)
        self.order, self.used = dealt(part.astype(np.int64), parts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def katz_scores(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10-probability of every whole text, learned from the rows that ``training`` selects (null: selected).

    Texts have A-Z lowered; tokens are the words between ASCII white space and one end per text. Returns one row per input
    row: ``doc_id``, ``held_out`` (not learned from), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single words with one added to each count) and ``score``. Null and empty texts are one token, the end.
    Repeated rows count as often as they occur. Without training rows every token is the unknown word, of probability 1.
    """
    blocks = text_blocks(docs.select(F.col(id_col).alias("doc_id"), F.coalesce(training, F.lit(True)).alias("training"), text_col), NOT_SPACE)
    parts = part_count(blocks)
    learned = blocks.select(F.explode(F.arrays_zip("sizes", "training")).alias("text")).where("text.training")
    tokens = learned.agg(F.sum(F.col("text.sizes") + F.lit(1).cast("long"))).first()[0] or 0

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            of, _, words, hashes = _sequence(read_block(row))
            counts = np.bincount(words[np.array(row["training"])[of]], minlength=len(hashes) - 1)
            order, used = _word_order(hashes, parts)
            keys, counts = hashes[:-1][order], counts[order]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([p for p, _, _ in used], pa.int32()), "block": pa.array([row["block"]] * len(used), pa.int64()),
                "keys": [pack(keys[a:b]) for _, a, b in used], "counts": [pack(counts[a:b]) for _, a, b in used],
            })

    word_counts = key_totals(blocks.mapInArrow(ask_words, "part int, block long, keys binary, counts binary"), parts)
    spectrum = word_counts.where("spectrum is not null").select(F.posexplode("spectrum").alias("r", "n")).groupBy("r").agg(F.sum("n").alias("n"))
    found = {r.r: r.n for r in spectrum.collect()}
    model = WordModel(tokens, [found.get(r, 0) for r in range(max(found, default=DISCOUNTED + 1) + 1)])
    counted = with_answers(blocks, word_counts, word_counts="totals", word_numbers="numbers")

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            b = _Counted(row, parts)
            counts = np.bincount(b.inverse[np.array(row["training"])[b.of]], minlength=len(b.order))
            columns = {"contexts": b.numbers[b.context], "words": b.numbers[b.word], "word_counts": b.counts[b.word], "counts": counts}
            columns = {name: values[b.order] for name, values in columns.items()}
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([p for p, _, _ in b.used], pa.int32()), "block": pa.array([row["block"]] * len(b.used), pa.int64()),
                **{name: [pack(values[i:j]) for _, i, j in b.used] for name, values in columns.items()},
            })

    bins = [f"n{r}" for r in range(1, DISCOUNTED + 3)]

    def total(group: pa.Table) -> pa.Table:
        column = lambda name: [unpack(x, np.int64) for x in group[name].to_pylist()]
        contexts, words = column("contexts"), column("words")
        _, where, totals, inverse = add_up([_pair_keys(c, w)[1] for c, w in zip(contexts, words)], column("counts"))
        answers = np.split(totals[inverse], np.cumsum([len(w) for w in words])[:-1])
        where, seen = where[totals > 0], totals[totals > 0]
        contexts, of = np.unique(np.concatenate(contexts)[where], return_inverse=True)
        lower = model.probability(np.concatenate(column("word_counts"))[where])
        cells = np.bincount(of * len(bins) + np.minimum(seen, len(bins)) - 1, minlength=len(contexts) * len(bins)).reshape(-1, len(bins))
        sums = pa.table({
            "context": contexts, "total": np.bincount(of, seen, len(contexts)).astype(np.int64),
            "lower": np.bincount(of, lower, len(contexts)).astype(float), **{b: cells[:, i] for i, b in enumerate(bins)},
        })
        told = pa.table({"block": group["block"], "part": group["part"], "totals": [pack(a) for a in answers]})
        return pa.concat_tables([told, sums], promote_options="default").select([*told.column_names, *sums.column_names])

    ddl = f"block long, part int, totals binary, context long, total long, lower double, {', '.join(f'{b} long' for b in bins)}"
    asked = counted.mapInArrow(ask_pairs, "part int, block long, contexts binary, words binary, word_counts binary, counts binary")
    pair_counts = checkpoint(asked.groupBy("part").applyInArrow(total, ddl))
    contexts = pair_counts.where("context is not null").groupBy("context").agg(*[F.sum(c).alias(c) for c in ["total", "lower", *bins]])
    contexts = checkpoint(contexts)
    spectrum = contexts.agg(*[F.sum(b) for b in bins]).first()
    pair_losses = losses([0, *[n or 0 for n in spectrum]])

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids in ((batch.slice(i, 1).to_pylist()[0], batch["doc_id"][i].values) for batch in batches for i in range(len(batch))):
            b = _Counted(row, parts)
            of, seen = b.of, in_asked_order(row["pair_counts"], b.order)[b.inverse]
            pair = (seen - pair_losses[np.minimum(seen, DISCOUNTED)]) / np.maximum(b.before, 1)
            score = np.log10(np.where(seen > 0, pair, model.probability(b.known)))
            backed_off = (seen == 0) & (b.before > 0)
            n = len(ids)
            bounds = np.concatenate([[0], np.cumsum(np.bincount(of[backed_off], minlength=n))])
            base = np.log10((b.known + 1) / (model.tokens + model.distinct + 1))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([row["block"]] * n, pa.int64()), "place": pa.array(range(n), pa.int32()), "doc_id": ids,
                "held_out": [not x for x in row["training"]], "n_tokens": np.bincount(of, minlength=n), "n_known": np.bincount(of[b.known > 0], minlength=n),
                "base_score": np.bincount(of, base, n), "score": np.bincount(of, score, n),
                "contexts": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), b.numbers[b.contexts[backed_off]]),
            })

    ddl = f"block long, place int, doc_id {docs.schema[id_col].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, base_score double, score double, contexts array<long>"
    scored = checkpoint(with_answers(counted, pair_counts.where("block is not null"), pair_counts="totals").mapInArrow(evaluate, ddl))

    lost = sum(F.col(b) * float(pair_losses[min(r, DISCOUNTED)]) for r, b in enumerate(bins, 1))
    weights = contexts.select("context", F.log10(lost / F.col("total") / (1 - F.col("lower"))).alias("weight"))
    steps = scored.select("block", "place", F.explode("contexts").alias("context")).join(weights, "context")
    steps = steps.groupBy("block", "place").agg(F.sum("weight").alias("weight"))
    return scored.join(steps, ["block", "place"], "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log10-probability; one in seven is scored without being learned from."""
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return katz_scores(read_table(spark, source_dir, "documents"), learned)
