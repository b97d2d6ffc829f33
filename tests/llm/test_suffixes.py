"""String removal against a direct search, and suffix order against Python's sort."""

from __future__ import annotations

import os
import random

import numpy as np

from erpmeld.llm import suffixes
from erpmeld.llm.suffixes import WIDTH, remove_known_strings, sort_suffixes


def expected(rows: list[tuple]) -> dict[int, tuple[int, int, bytes]]:
    first: dict[bytes, int] = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for k in range(len(t) - WIDTH + 1):
            first[t[k : k + WIDTH]] = min(i, first.get(t[k : k + WIDTH], i))
    out = {}
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - WIDTH + 1):
            if first[t[k : k + WIDTH]] < i:
                gone[k : k + WIDTH] = True
        out[i] = int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), bytes(b for b, g in zip(t, gone, strict=False) if not g)
    return out


def test_removed_bytes_match_a_direct_search(spark):
    rng = random.Random(6)
    words = ["the", "and", "of", "é", "日本", "\n", "ab", "abab", "x" * 30] + ["".join(rng.choices("abcdef", k=5)) for _ in range(80)]
    shared = [" ".join(rng.choices(words, k=n)) for n in (9, 12, 15, 40)]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 51, "a" * 200, "ab" * 60, shared[3]]
    for _ in range(90):
        text = " ".join(rng.choices(words, k=rng.choice([3, 20, 60])))
        for _ in range(rng.choice([0, 1, 2])):
            part = rng.choice(shared)
            text += part[rng.choice([0, rng.randrange(len(part))]) :] + rng.choice(words)
        texts.append(text)
    texts += texts[10:14]
    rows = [(i * 31 % 211, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, at int")
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_known_strings(docs).collect()}
    want = expected(rows)
    assert sum(w[0] for w in want.values()) > 3000
    assert got == want


def test_common_line_between_different_neighbours_is_not_sorted_in_one_task(spark, monkeypatch):
    rng = random.Random(3)
    line = "This line of seventy bytes or so stands in every one of the documents."
    rows = [(i, "".join(rng.choices("abcdefgh", k=60)) + line + "".join(rng.choices("abcdefgh", k=60))) for i in range(60)]
    rows += [(60 + i, rows[i][1][: 90 + i]) for i in range(20)] + [(90, rows[3][1])]
    sort = suffixes._runs

    def limited(table):
        if table.num_rows and max(np.unique(table["anchor"].to_numpy(), return_counts=True)[1]) > 10:
            raise ValueError("too many segments of one anchor")
        return sort(table)

    monkeypatch.setattr(suffixes, "CROWDED", 10, raising=False)
    monkeypatch.setattr(suffixes, "_runs", limited)
    got = remove_known_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected(rows)


def test_only_the_found_strings_stay_on_disk_and_common_lines_are_not_stored_string_by_string(spark, monkeypatch):
    rng = random.Random(4)
    line = "A line that every document has, whatever stands before or after it, ever again."
    rows = [(i, "".join(rng.choices("abcdefgh", k=40)) + line + "".join(rng.choices("abcdefgh", k=40))) for i in range(80)]
    sizes, store = {}, suffixes.stored

    def counted(df, purpose, *args, **kwargs):
        table = store(df, purpose, *args, **kwargs)
        sizes.setdefault(purpose, []).append((table.count(), table.inputFiles()[0].rsplit("/", 1)[0]))
        return table

    monkeypatch.setattr(suffixes, "CROWDED", 10)
    monkeypatch.setattr(suffixes, "stored", counted)
    got = remove_known_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected(rows)
    segments = sizes["segments"][0][0]
    assert max(n for tables in sizes.values() for n, _ in tables) <= 4 * segments
    left = {purpose for purpose, tables in sizes.items() for _, folder in tables if os.path.exists(folder.removeprefix("file://"))}
    assert left == {"known-strings"}


def test_suffix_order():
    rng = np.random.default_rng(0)
    text = rng.integers(97, 99, 400, dtype=np.uint8).tobytes() + b"abcabc" * 40 + b"\0\0a" * 30
    starts = np.arange(len(text) - WIDTH + 1)
    order, classes = sort_suffixes(text, starts)
    strings = [text[k : k + WIDTH] for k in order]
    assert strings == sorted(text[k : k + WIDTH] for k in starts)
    assert all((a == b) == (x == y) for a, b, x, y in zip(strings, strings[1:], classes, classes[1:], strict=False))


def test_strings_that_are_equal_to_their_end_need_no_trie(monkeypatch):
    monkeypatch.setattr(suffixes, "BlindTrie", None)
    text = bytes(range(100)) * 3
    order, classes = sort_suffixes(text, np.arange(len(text) - WIDTH + 1))
    assert [text[k] for k in order] == sorted(text[: len(text) - WIDTH + 1])
    assert len(np.unique(classes)) == 100


def test_repeated_ids_null_ids_and_empty_table(spark):
    text = "0123456789" * 6
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_removed) for r in remove_known_strings(docs).collect()))
    assert got == [(0, 0), (1, 0), (1, 0), (2, 60)]
    assert remove_known_strings(docs.limit(0)).count() == 0
