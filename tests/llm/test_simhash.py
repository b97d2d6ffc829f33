"""Fingerprints and groups against a brute-force comparison of all documents."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from erpmeld.llm.simhash import bucket_masks, close_pairs, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string, key long"


def fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], radius: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= radius and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)] + ["Ünï", "日本", "İ"]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one\ttwo"), (5, "ONE")]
    for i in range(6, 150):
        if rng.random() < 0.6 and i > 10:
            text = rng.choice(rows[6:])[1].split(" ")
            for _ in range(rng.choice([0, 1, 1, 2])):
                text[rng.randrange(len(text))] = rng.choice(words)
        else:
            text = rng.choices(words, k=rng.choice([3, 8, 400, 1500]))
        rows.append((i, " ".join(text)))
    rows = [(i * 7 % 151, t) for i, t in rows]
    got = near_duplicates(spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)).collect()
    prints = {i: fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == components(prints, 2)
    assert len(set(components(prints, 2).values())) < len(rows) - 20


def test_bit_sliced_comparison_finds_all_close_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 3), dtype=np.uint64)
    prints = base[rng.integers(0, 40, 300)] ^ flips[:, 0] ^ flips[:, 1] ^ np.where(rng.random(300) < 0.5, flips[:, 2], np.uint64(0))
    for radius in range(5):
        want = {(i, j) for i in range(300) for j in range(i + 1, 300) if (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}
        got = [(int(i), int(j)) for a, b in close_pairs(prints, radius) for i, j in zip(a, b, strict=True)]
        assert sorted(got) == sorted(want)
        masks = [m % (1 << 64) for m in bucket_masks(radius)]
        assert all(any((int(prints[i]) ^ int(prints[j])) & m == 0 for m in masks) for i, j in want)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d", "", 1), (1, "a b c d", "", 1), (None, "a b c d", "", 1)], SCHEMA)
    assert [r.component_id for r in near_duplicates(docs).collect()] == [1, 1, 1]
    assert near_duplicates(docs.limit(0)).count() == 0
