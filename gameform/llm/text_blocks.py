"""Tokenised texts in blocks, and totals of what all blocks count together.

Word runs of a corpus are mostly rare, so counting them as rows of a grouping sends several times the corpus through the
shuffle. A block of texts instead counts its own runs, sends hashes and counts as packed arrays to the parts that add
them up, and gets the corpus totals back in the order in which it asked. A block names each distinct run once, so a
frequent run loads no part more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.llm.words import NOT_SPACE, text_words
from gameform.session import checkpoint

#: Words of a block at least, unless its task has fewer; a block ends with a whole text.
BLOCK_WORDS = 1 << 20
#: Words of the corpus per part, so that a part's runs fit in one task.
PART_WORDS = 1 << 20
#: Totals up to which the number of distinct runs is told for each total.
SPECTRUM = 8


def pack(values: np.ndarray) -> bytes:
    """Array as compressed bytes, those of equal weight side by side."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack(data: bytes, dtype: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    raw = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


class TextBlock(NamedTuple):
    """Consecutive texts: ``first[i]:first[i + 1]`` are the tokens of the i-th, each a place among the distinct ``words``."""

    first: np.ndarray
    tokens: np.ndarray
    opens: np.ndarray
    words: pa.Array
    hashes: np.ndarray


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The given words of a buffer, each followed by a space."""
    sizes = ends - starts + 1
    stops = np.cumsum(sizes)
    at = np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - stops + sizes, sizes)
    out = data[np.minimum(at, len(data) - 1)] if len(data) else np.zeros(0, np.uint8)
    out[stops - 1] = 0x20
    return out


def text_blocks(docs: DataFrame, word_bytes: np.ndarray, break_bytes: np.ndarray | None = None) -> DataFrame:
    """Texts (last column of ``docs``) as stored blocks; the other columns become arrays with one entry per text.

    Words are runs of ``word_bytes`` with A-Z lowered. A token ``opens`` a piece if a byte of ``break_bytes`` or the text's
    beginning stands before it. Null texts have no words.
    """
    carried = docs.schema.fields[:-1]

    def block(number: int, rows: list[pa.RecordBatch], parts: list) -> pa.RecordBatch:
        shift = np.concatenate([[0], np.cumsum([len(p.data) for p in parts])])
        data = np.concatenate([p.data for p in parts])
        starts = np.concatenate([p.starts + s for p, s in zip(parts, shift)])
        ends = np.concatenate([p.ends + s for p, s in zip(parts, shift)])
        sizes = np.concatenate([np.diff(p.first) for p in parts])
        opens = np.zeros(len(starts) + 1, bool)
        opens[np.concatenate([[0], np.cumsum(sizes)])] = True
        if break_bytes is not None and len(starts):
            breaks = np.concatenate([[0], np.cumsum(break_bytes[data])])
            opens[1:-1] |= breaks[starts[1:]] > breaks[ends[:-1]]
        _, where, tokens, counts = np.unique(np.concatenate([p.hashes for p in parts]), return_index=True, return_inverse=True, return_counts=True)
        # Frequent words come first: their places are small numbers.
        order = np.argsort(-counts, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        found = {
            "block": pa.array([number], pa.int64()), "sizes": pa.array([sizes], pa.list_(pa.int32())),
            "tokens": [pack(place[tokens])], "opens": [pack(np.packbits(opens[:-1]))],
            "words": [pack(_joined(data, starts[where[order]], ends[where[order]]))],
        }
        table = pa.Table.from_batches(rows).combine_chunks()
        bounds = pa.array([0, len(table)], pa.int32())
        for name in table.column_names:
            column = table[name]
            found[name] = pa.ListArray.from_arrays(bounds, column.combine_chunks() if column.num_chunks != 1 else column.chunk(0))
        return pa.RecordBatch.from_pydict(found)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, parts, size = TaskContext.get().partitionId() << 33, [], [], 0
        for batch in batches:
            start = 0
            texts, others = batch.column(batch.num_columns - 1), batch.select(range(batch.num_columns - 1))
            for words in text_words(texts, word_bytes):
                rows.append(others.slice(start, len(words.first) - 1))
                parts.append(words)
                start, size = start + len(words.first) - 1, size + len(words.starts)
                if size >= BLOCK_WORDS:
                    yield block(number, rows, parts)
                    number, rows, parts, size = number + 1, [], [], 0
        if rows:
            yield block(number, rows, parts)

    ddl = "block long, sizes array<int>, tokens binary, opens binary, words binary"
    return checkpoint(docs.mapInArrow(blocks, ", ".join([ddl, *[f"{f.name} array<{f.dataType.simpleString()}>" for f in carried]])))


def read_block(row: dict) -> TextBlock:
    """The block in a row of :func:`text_blocks`."""
    tokens = unpack(row["tokens"], np.int32)
    joined = pa.array([unpack(row["words"], np.uint8).tobytes()], pa.binary()).cast(pa.large_string())
    parts = list(text_words(joined, NOT_SPACE, lower=False))[0]
    text = parts.data.tobytes()
    offsets = pa.array(np.append(parts.starts, len(text)), pa.int64())
    words = pa.LargeStringArray.from_buffers(len(parts.starts), offsets.buffers()[1], pa.py_buffer(text))
    opens = np.unpackbits(unpack(row["opens"], np.uint8), count=len(tokens)).astype(bool)
    return TextBlock(np.concatenate([[0], np.cumsum(row["sizes"])]).astype(np.int64), tokens, opens, words, parts.hashes)


def part_count(blocks: DataFrame) -> int:
    """Number of parts that suits the words of all blocks."""
    words = blocks.selectExpr("sum(aggregate(sizes, 0L, (a, x) -> a + x)) as n").first().n
    return 1 + (words or 0) // PART_WORDS


def dealt(part: np.ndarray, parts: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The order that puts entries of one part side by side, and each used part with its bounds in that order."""
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    used = np.flatnonzero(np.diff(bounds))
    return order, [(int(p), int(bounds[p]), int(bounds[p + 1])) for p in used]


def add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the first place and the total of each, and each entry's place among them."""
    distinct, where, inverse = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, inverse, np.concatenate(counts))
    return distinct, where, totals, inverse


def key_totals(requests: DataFrame, parts: int = 0) -> DataFrame:
    """Totals of the keys in ``requests`` (part, block, keys, counts) over all blocks: (block, part, totals, numbers, spectrum).

    ``totals`` follows the order of the block's keys. With ``parts``, so does ``numbers``: a number of its own for every key
    of the corpus, small for frequent ones. One row of each part has a ``spectrum``: the number of distinct keys with a
    total of 0, 1, ... and at last of ``SPECTRUM`` or more.
    """

    def total(group: pa.Table) -> pa.Table:
        keys = [unpack(k, np.uint64) for k in group["keys"].to_pylist()]
        bounds = np.cumsum([len(k) for k in keys])[:-1]
        _, _, totals, inverse = add_up(keys, [unpack(c, np.int64) for c in group["counts"].to_pylist()])
        spectrum = np.bincount(np.minimum(totals, SPECTRUM), minlength=SPECTRUM + 1)
        numbers = None
        if parts:
            place = np.empty(len(totals), np.int64)
            place[np.argsort(-totals, kind="stable")] = np.arange(len(totals)) * parts + group["part"][0].as_py()
            numbers = [pack(n) for n in np.split(place[inverse], bounds)]
        return pa.table({
            "block": group["block"], "part": group["part"], "totals": [pack(t) for t in np.split(totals[inverse], bounds)],
            "numbers": pa.array(numbers or [None] * len(keys), pa.binary()),
            "spectrum": pa.array([spectrum, *[None] * (len(keys) - 1)], pa.list_(pa.int64())),
        })

    return checkpoint(requests.groupBy("part").applyInArrow(total, "block long, part int, totals binary, numbers binary, spectrum array<long>"))


def with_answers(blocks: DataFrame, answers: DataFrame, **names: str) -> DataFrame:
    """``blocks`` with columns of ``answers`` (block, part, ...) as arrays in the order of the parts, named ``name=column``."""
    each = answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", *names.values()))).alias("found"))
    return blocks.join(each.select("block", *[F.col(f"found.{c}").alias(name) for name, c in names.items()]), "block", "left")


def in_asked_order(answers: list[bytes] | None, order: np.ndarray) -> np.ndarray:
    """Totals in the order of the keys before :func:`dealt` put them in ``order``."""
    out = np.zeros(len(order), np.int64)
    if len(order):
        out[order] = np.concatenate([unpack(a, np.int64) for a in answers])
    return out
