"""Spelling variants against comparisons of all words with each other."""

from __future__ import annotations

import random

import pytest

from erpmeld.llm import spelling


def _near(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter lies between two words."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    at = next((i for i, c in enumerate(short) if c != long[i]), len(short))
    return short[at + (len(a) == len(b)) :] == long[at + 1 :]


@pytest.mark.parametrize("longest", [40, 6, 1])
def test_neighbours_match_all_comparisons(spark, longest):
    """Whatever lengths the trie takes, the rest is compared by hashes."""
    draw = random.Random(longest)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 9))) for _ in range(700)} | {"z" * 50, "z" * 51, "z" * 49 + "y"}
    found = spelling.neighbours(spark.createDataFrame([(w,) for w in [*words, "", None]], "word string"), longest)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if _near(a, b)}


def _grouped(spark, counts: dict[str | None, int]) -> dict[str, tuple]:
    rows = [(word, word) for word, n in counts.items() for _ in range(n)]
    found = spelling.group_variants(spark.createDataFrame(rows, "word string, form string"))
    return {r.word: tuple(r)[1:] for r in found.collect()}


def test_forms_lead_to_the_most_frequent_spelling(spark):
    counts = {"colour": 30, "color": 12, "colr": 50, "colors": 5, "coloor": 3, "rare_": 2, "house": 4, "mouse": 8, "louse": 8, None: 9}
    assert _grouped(spark, counts) == {
        "colour": (None, "colour", 30, 2, None),
        "color": ("colour", "colour", 12, 3, 30),
        "colors": ("color", "colour", 5, 1, 12),
        "coloor": ("colour", "colour", 3, 2, 30),
        "house": ("louse", "louse", 4, 2, 8),
        "mouse": (None, "mouse", 8, 2, None),
        "louse": (None, "louse", 8, 2, None),
    }


def test_long_chains_of_forms(spark):
    counts = {"aaaaa" + "b" * i: 3 * 2**i for i in range(9)}
    got = _grouped(spark, counts)
    assert {row[1] for row in got.values()} == {"aaaaabbbbbbbb"}


def test_words_of_odd_texts(spark):
    rows = [(1, "Été 2x ÉTÉ\nabc", "w"), (2, None, "w"), (3, "", "w"), (None, "a-b", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = sorted((r.doc_id or 0, r.word) for r in spelling.words(docs).collect())
    assert got == sorted([(1, "Été".replace("E", "e")), (1, "x"), (1, "ÉtÉ"), (1, "abc"), (0, "a"), (0, "b")])
    assert spelling.group_variants(spelling.words(docs.limit(0))).count() == 0


def test_small_ratios_are_refused(spark):
    with pytest.raises(ValueError, match="circle"):
        spelling.group_variants(spark.createDataFrame([], "word string"), ratio=1)
