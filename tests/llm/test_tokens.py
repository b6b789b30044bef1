"""Byte-level BPE and word-piece counts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import tiktoken

from gameform.llm import byte_bpe, token_counts


def test_ids_equal_the_reference_encoder_and_decode_to_the_text():
    ranks = byte_bpe.read_ranks(byte_bpe._rank_content(None))
    codec = byte_bpe.ByteBpe(ranks)
    reference = tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(8)
    odd = [*map(chr, range(0x180)), "\x85", " ", "　", "​", "中", "😀", "́", " ", " ", "\n"]
    texts = ["", " ", "a  b", "a \n b  ", "it's 12,5 l'été"] + ["".join(rng.choices([*odd, *" " * 200], k=rng.randint(0, 40))) for _ in range(3000)]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_encoding_keeps_every_row(documents, no_documents, odd_documents):
    found = byte_bpe.encoded(documents).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in odd_documents)
    assert all(len(r.ids) == 4 * r.n_tokens for r in found)
    assert byte_bpe.encoded(no_documents).count() == 0


def _longest_match(word, starts, continuations):
    at = pieces = 0
    while at < len(word):
        known = continuations if at else starts
        end = next((e for e in range(len(word), at, -1) if word[at:e] in known), None)
        if end is None:
            return 1
        at, pieces = end, pieces + 1
    return pieces


def test_piece_counts_equal_longest_match():
    rng = random.Random(1)
    drawn = lambda most: bytes(rng.choices(b"abc", k=rng.randint(1, most)))
    for _ in range(500):
        starts, continuations = ({drawn(5) for _ in range(rng.randint(1, 12))} for _ in range(2))
        counter = token_counts.PieceCounter(starts, continuations)
        for word in [b"", *[drawn(12) for _ in range(20)]]:
            assert counter.count(word) == _longest_match(word, starts, continuations)


def test_piece_counts_of_documents(documents, no_documents, odd_documents):
    found = token_counts.piece_counts(documents).collect()
    assert Counter((r.doc_id, r.n_words) for r in found) == Counter((r[0], len((r[1] or "").encode().split())) for r in odd_documents)
    assert all(r.n_pieces >= r.n_words for r in found)
    assert token_counts.piece_counts(no_documents).count() == 0
