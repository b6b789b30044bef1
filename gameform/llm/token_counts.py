"""Word-piece counts of whole texts by greedy longest match in linear time.

The vocabulary is a trie with two roots, for pieces that start a word and for pieces that continue one. When no edge
fits the next byte, a failure link leads to the trie node of the text that is left after the longest matching pieces
are cut off, and the link carries the number of those pieces. So every byte is read once, nothing is backed up, and
the pieces themselves are never built.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gameform.llm.byte_bpe import RANK_FILE, read_ranks
from gameform.llm.tables import read_table
from gameform.llm.words import NOT_SPACE, text_words

#: Words whose piece counts a Python worker keeps.
CACHED = 2_000_000
_START, _WITHIN, _NONE = 0, 1, -1


class PieceCounter:
    """Counts the pieces of single words. ``starts`` begin a word, ``continuations`` follow another piece."""

    def __init__(self, starts: Iterable[bytes], continuations: Iterable[bytes]):
        #: Counts of words met before, by word hash.
        self.known: dict[int, int] = {}
        self._next: dict[int, int] = {}
        whole = {_START: False, _WITHIN: False}
        for root, pieces in ((_START, starts), (_WITHIN, continuations)):
            for piece in pieces:
                node = root
                for byte in piece:
                    edge = node << 8 | byte
                    if edge not in self._next:
                        self._next[edge] = len(whole)
                        whole[len(whole)] = False
                    node = self._next[edge]
                if piece:
                    whole[node] = True
        self._fail = [_NONE] * len(whole)
        self._popped = [0] * len(whole)
        children: list[list[tuple[int, int]]] = [[] for _ in whole]
        for edge, node in self._next.items():
            children[edge >> 8].append((edge & 255, node))
        level = [_START, _WITHIN]
        while level:
            edges = [(parent, byte, node) for parent in level for byte, node in children[parent]]
            for parent, byte, node in edges:
                if whole[node]:
                    self._fail[node], self._popped[node] = _WITHIN, 1
                    continue
                at, popped = self._fail[parent], self._popped[parent]
                while at != _NONE and (at << 8 | byte) not in self._next:
                    popped += self._popped[at]
                    at = self._fail[at]
                if at != _NONE:
                    self._fail[node], self._popped[node] = self._next[at << 8 | byte], popped
            level = [node for _, _, node in edges]

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; 1 for a word that the vocabulary cannot build, which is one unknown piece."""
        follow, fail, popped = self._next, self._fail, self._popped
        node, pieces = _START, 0
        for byte in word:
            while (step := follow.get(node << 8 | byte, _NONE)) == _NONE:
                pieces += popped[node]
                node = fail[node]
                if node == _NONE:
                    return 1
            node = step
        while node != _WITHIN:
            pieces += popped[node]
            node = fail[node]
            if node == _NONE:
                return min(1, len(word))
        return pieces


@lru_cache(maxsize=2)
def counter_from_ranks(content: bytes) -> PieceCounter:
    """Counter over a byte-level vocabulary: tokens behind a space start words, others continue them, bytes do both."""
    tokens = list(read_ranks(content))
    starts = {t[1:] for t in tokens if t[:1] == b" "} | {t for t in tokens if len(t) == 1}
    return PieceCounter(starts, {t for t in tokens if not t[:1].isspace()})


def piece_counts(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of words and of word pieces of every whole text, words being parted by ASCII white space.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_pieces``. Null and empty texts have none of either. The
    vocabulary file (under 1 MB) is read from ``tokenizer_dir`` or the folder in ``TOKENIZER_DIR`` where the job starts.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_from_ranks(content.value)
        known = counter.known
        for batch in batches:
            row = 0
            for words in text_words(batch.column(1), NOT_SPACE, lower=False):
                hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                if len(known) > CACHED:
                    known.clear()
                data = words.data.tobytes()
                keys = hashes.tolist()
                for key, a, b in zip(keys, words.starts[first].tolist(), words.ends[first].tolist(), strict=True):
                    if key not in known:
                        known[key] = counter.count(data[a:b])
                pieces = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))[which]
                sums = np.concatenate([[0], np.cumsum(pieces)])
                part = batch.slice(row, len(words.first) - 1)
                row += len(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(words.first)), pa.array(np.diff(sums[words.first]))], ["doc_id", "n_words", "n_pieces"]
                )

    return docs.select(id_col, text_col).mapInArrow(count, f"doc_id {id_type}, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    return piece_counts(read_table(spark, source_dir, "documents"))
