"""Ids of many texts at once against encoding each by the tokenizer, and how often words are cut."""

from __future__ import annotations

import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from erpmeld.llm import tokens
from erpmeld.llm.tokens import TokenEncoder, read_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up texts are mixed from these: white space of all kinds, and what looks like it.
PARTS = [" ", " ", " ", "  ", "\n", "\t", "\r\n", "\0", "\x1c", "\x85", "\xa0", " ", "　", "«", "“", "ひ", "語", "é", "word", "It's", "12", "!", "'"]


@pytest.mark.parametrize("max_kept", [3, 1000])
def test_ids_equal_those_of_each_text(monkeypatch, max_kept):
    monkeypatch.setattr(tokens, "PORTION", 500)
    rng = random.Random(0)
    texts = [None, "", " ", "  ", "x", "a<|endoftext|> b", "", *("".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(3000)), "long " * 300, None]
    encoder, tokenizer, got = TokenEncoder(read_tokenizer(PATH), max_kept=max_kept), Tokenizer.from_file(PATH), []
    batches = list(tokens.portions(iter([pa.record_batch({"text": pa.array(texts)}), pa.record_batch({"text": pa.array([], pa.string())})]), 0))
    assert len(batches) > 20
    for batch in batches:
        ids, ends = encoder.encode(batch.column(0))
        got += [ids[a:b].tolist() for a, b in pairwise([0, *ends.tolist()])]
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_words_of_many_texts_are_cut_once(monkeypatch):
    cut = []

    class Counted:
        def findall(self, text: str) -> list[str]:
            cut.extend(found := pieces.findall(text))
            return found

    pieces = tokens.PIECES
    monkeypatch.setattr(tokens, "PIECES", Counted())
    TokenEncoder(read_tokenizer(PATH)).encode(pa.array(["First, second third"] * 100))
    assert sorted(p for p in cut if p != tokens.END) == [" second", " third", ",", "First"]


def test_texts_that_are_not_utf8_are_refused():
    broken = pa.array([b"a b\xff c"]).view(pa.string())  # made up for this test
    with pytest.raises(pa.ArrowInvalid):
        TokenEncoder(read_tokenizer(PATH)).encode(broken)
