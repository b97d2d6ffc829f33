"""Passage removal against a direct search for equal windows."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from erpmeld.llm.anchors import run_hashes, window_anchors
from erpmeld.llm import passages
from erpmeld.llm.passages import WIDTH, covered_words, remove_repeats, word_codes


def expected(texts: list[str | None]) -> list[tuple[int, int, str]]:
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + WIDTH]) for w in words for i in range(len(w) - WIDTH + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - WIDTH + 1) if seen[tuple(w[i : i + WIDTH])] > 1 for k in range(WIDTH)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), sha256(kept).hexdigest()))
    return out


def sample() -> list[str | None]:
    rng = random.Random(8)
    words = [f"w{k}" for k in range(400)] + ["é", "日本語", "x" * 70, "y" * 70]
    shared = [rng.choices(words, k=n) for n in (34, 35, 36, 50, 90, 200)]
    texts: list[str | None] = [None, "", " \n", "a " * 34, "a " * 35, "b " * 36, "c d " * 40]
    for _ in range(120):
        text = rng.choices(words, k=rng.choice([5, 40, 150]))
        for _ in range(rng.choice([0, 0, 1, 2])):
            part = rng.choice(shared)
            a = rng.randrange(len(part))
            text += part[rng.choice([0, a]) :] + rng.choices(words, k=rng.choice([0, 3]))
        texts.append(rng.choice([" ", "\n", " \t "]).join(text))
    return texts + texts[20:25]


@pytest.mark.parametrize("portion", [400, 250_000])
def test_removed_words_match_a_direct_search(spark, monkeypatch, portion):
    monkeypatch.setattr(passages, "PORTION", portion)
    texts = sample()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, of string")
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    want = expected(texts)
    assert sum(w[1] for w in want) > 2000
    assert [(got[i].n_words, got[i].n_removed, got[i].kept_sha256) for i in range(len(texts))] == want
    assert all(got[i].text == t for i, t in enumerate(texts) if not want[i][1])


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "short")], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(docs).collect()) == [0, 40, 40]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_texts_that_share_nothing_are_spared_the_automaton(spark, monkeypatch):
    def limited(documents):
        if any(words[0] == b"alone0" for words, _ in documents):
            raise ValueError("a text that shares nothing was searched")
        return covered_words(documents)

    monkeypatch.setattr(passages, "covered_words", limited)
    passage = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(1, passage), (2, " ".join(f"alone{k}" for k in range(60))), (3, f"x {passage} y")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()} == {1: 40, 2: 0, 3: 40}


def test_different_texts_with_one_id_are_judged_apart(spark):
    passage = " ".join(f"w{k}" for k in range(40))
    other = " ".join(f"x{k}" for k in range(60))
    docs = spark.createDataFrame([(1, passage), (1, other), (1, "short"), (None, passage), (None, None)], "doc_id long, text string")
    got = sorted((r.n_words, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(0, 0), (1, 0), (40, 40), (40, 40), (60, 0)]


def test_one_given_place_finds_all_others():
    passage = [b"p%d" % k for k in range(80)]
    part = [b"a", *passage[10:50], b"b"]
    cut = [b"c", *passage[:34]]
    covered = covered_words([(passage, np.arange(46)), (part, np.empty(0, np.int64)), (cut, np.empty(0, np.int64))])
    assert [int(c.sum()) for c in covered] == [80, 40, 0]


def test_passage_of_two_documents_with_words_of_different_length(spark):
    passage = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(1, f"{passage} short"), (2, f"{'x' * 20} {passage}"), (3, f"{'y' * 70} {'z' * 50}")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()} == {1: 40, 2: 40, 3: 0}


def test_equal_runs_hash_alike_and_share_anchors():
    codes = word_codes([b"a", b"b" * 70, b"c", b"a", b"b" * 70, b"c", b"d"])
    hashes = run_hashes(codes, 3)
    assert len(hashes) == 5 and hashes[0] == hashes[3] and len(np.unique(hashes)) == 4
    values = np.random.default_rng(0).integers(0, 1 << 63, 50, dtype=np.uint64)
    for span in (1, 2, 7, 32):
        assert window_anchors(values, span).tolist() == [min(values[i : i + span]) for i in range(51 - span)]
