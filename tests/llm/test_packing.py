"""Pieces against whole-text encoding, and packing against capacities and the lower bound."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from erpmeld.llm.packing import best_fit, pack, token_pieces
from erpmeld.llm.tokens import read_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, length string, row long"


def test_pieces_rebuild_every_document_and_fill_sequences(spark):
    texts = [None, "", "a", "x " * 31, "word " * 15, "x<|endoftext|> y", "a  b \n\n c d\x1c e", "日本語 " * 40, "It's 12:30,  we'll go!"] * 3
    docs = spark.createDataFrame([(i, t, "other", None) for i, t in enumerate(texts)], SCHEMA)
    got = pack(token_pieces(docs, read_tokenizer(PATH), capacity=16, end_id=2), capacity=16).collect()
    tokenizer = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 16 for r in pieces[1:])
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    sequences: dict = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 16
    assert len(sequences) <= -(-sum(r.length for r in got) // 16) + 2


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(0).integers(1, 70, 3000)
    bins, offsets = best_fit(lengths, (100, 4, 5000), rule)
    assert (offsets >= 0).all()
    for b in np.unique(bins):
        inside = lengths[bins == b]
        assert inside.sum() <= 100 and len(inside) <= 4 and ((inside**2).sum() <= 5000 or len(inside) == 1)


def test_more_items_than_bins_can_close():
    lengths = np.random.default_rng(2).integers(1, 1024, 8192)
    bins, _ = best_fit(lengths, (1024, 1024, 1024**2))
    assert len(np.unique(bins)) <= 1.01 * lengths.sum() / 1024 + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert pack(token_pieces(docs, read_tokenizer(PATH), capacity=16, end_id=2), capacity=16).count() == 0
