"""Byte-level BPE through a SentencePiece model that is written directly from a rank file.

A rank file lists the byte string of every token in merge order. Each byte string becomes a piece of one character per
byte, with its negative rank as score, so SentencePiece's best-score merges are the rank file's merges. Normalisation
is off. Texts are split into pre-tokens by a pattern, each is encoded on its own, and ids map back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from gameform.llm.tables import read_table

#: Split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Segments of text, and pre-tokens, whose ids a Python worker keeps.
CACHED = 500_000
_WIDE_GAP = re.compile(r" (?:(?<=\s )\s|(?<=\s )\Z)").search
#: Bytes 0 to 255 stand as the letters from U+4E00 on, which no normaliser or splitter treats specially.
_FIRST = 0x4E00
_AS_TEXT = {b: chr(_FIRST + b) for b in range(256)}


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 string and one number a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if rank}


def _piece_text(token: bytes) -> str:
    return token.decode("latin-1").translate(_AS_TEXT)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out + bytes([n]))


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a serialised protocol buffer message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + np.float32(value).tobytes()
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def model_bytes(ranks: dict[bytes, int]) -> bytes:
    """A SentencePiece BPE model of the vocabulary. Piece 0 is the unknown piece; piece i + 1 is the i-th token by rank."""
    piece = lambda text, score, kind: _field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))
    pieces = [piece("<unk>", 0.0, 2)]
    pieces += [piece(_piece_text(token), -float(rank), 1) for token, rank in sorted(ranks.items(), key=lambda x: x[1])]
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, 0) + b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normaliser)


def _segments(text: str) -> list[str]:
    first, *rest = text.split(" ")
    return [first, *[" " + x for x in rest]]


class ByteBpe:
    """Encoder and decoder of one vocabulary. Ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(ranks))
        self._ids = np.array([0, *sorted(ranks.values())], "<u4")
        self._tokens = {r: t for t, r in ranks.items()}
        # A pre-token that is a token itself is that token, also where merges would not build it.
        self._whole = {t: np.array([r], "<u4").tobytes() for t, r in ranks.items()}
        self._known: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}
        self._pre_tokens = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall

    def _learn(self, segments: list[str]) -> None:
        """Encode segments that the worker has not met: split them into pre-tokens, merge each."""
        parts = [self._pre_tokens(x) for x in segments]
        ids = self._pieces
        new = list({p for x in parts for p in x if p not in ids})
        if len(ids) + len(new) > CACHED:
            ids.clear()
            new = list({p for x in parts for p in x})
        raw = [p.encode() for p in new]
        merged = self._model.encode([_piece_text(r) for r in raw], num_threads=1) if raw else []
        ids.update((p, self._whole.get(r) or self._ids[x].tobytes()) for p, r, x in zip(new, raw, merged, strict=True))
        self._known.update((s, b"".join(map(ids.__getitem__, x))) for s, x in zip(segments, parts, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each whole text.

        No pre-token holds a space behind its first character, unless it is all white space. So a text is cut before
        its spaces, and the ids of each segment are remembered. Texts with a space between or behind white space are
        one segment.
        """
        cut = [[t] if _WIDE_GAP(t) else _segments(t) for t in texts]
        new = {s for x in cut for s in x if s not in self._known}
        if len(self._known) + len(new) > CACHED:
            self._known.clear()
            new = {s for x in cut for s in x}
        self._learn(list(new))
        return [b"".join(map(self._known.__getitem__, x)) for x in cut]

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the text with these packed ids."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(content: bytes) -> ByteBpe:
    """One codec per vocabulary and Python worker."""
    return ByteBpe(read_ranks(content))


def _rank_content(tokenizer_dir: str | None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encoded(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Token ids of every whole text and the text decoded from them.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids`` (packed; left out unless ``with_ids``),
    ``ids_sha256``, ``decoded_sha256``. A null text is encoded as an empty one, which has no tokens. The vocabulary file
    (under 1 MB) is read where the job starts, from ``tokenizer_dir`` or the folder in ``TOKENIZER_DIR``.
    """
    content = docs.sparkSession.sparkContext.broadcast(_rank_content(tokenizer_dir))
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["doc_id", "n_tokens", *["ids"] * with_ids, "ids_sha256", "decoded_sha256"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                packed = codec.encode([text or "" for text in part.column(1).to_pylist()])
                counts = [len(ids) // 4 for ids in packed]
                digests = [hashlib.sha256(ids).hexdigest() for ids in packed]
                decoded = [hashlib.sha256(codec.decode(ids)).hexdigest() for ids in packed]
                columns = [pa.array(counts, pa.int64()), *[pa.array(packed, pa.binary())] * with_ids, pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    ddl = f"doc_id {id_type}, n_tokens long, {'ids binary, ' * with_ids}ids_sha256 string, decoded_sha256 string"
    return docs.select(id_col, text_col).mapInArrow(encode, ddl)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return encoded(read_table(spark, source_dir, "documents"), with_ids=False)
