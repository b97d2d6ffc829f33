"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np

from erpmeld.llm import vectors
from erpmeld.llm.vectors import bucket_codes, hadamard, near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, first string, size int"


def expected(rows: list[tuple], threshold: float) -> dict[int, tuple[int, int]]:
    unit = {}
    for i, v, label, *_ in rows:
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            x = np.array(v, np.float32).astype(float)
            unit[i] = x / np.linalg.norm(x), label
    near = {i: [j for j in unit if j != i and unit[i][1] == unit[j][1] and len(unit[i][0]) == len(unit[j][0]) and unit[i][0] @ unit[j][0] >= threshold] for i in unit}
    root = {i: i for i, *_ in rows}
    for _ in rows:
        for i, js in near.items():
            root[i] = min([root[i], *(root[j] for j in js)])
    return {i: (len(near.get(i, ())), root[i]) for i, *_ in rows}


def sample(n: int) -> list[tuple]:
    rng = np.random.default_rng(4)
    base = rng.normal(size=(25, 48))
    rows = []
    for i in range(n):
        v = base[rng.integers(25)] + rng.choice([0, 0.02, 0.15, 0.3]) * rng.normal(size=48)
        rows.append((i * 13 % 997, (v * rng.choice([1, 3])).astype(np.float32).tolist(), int(rng.integers(2)), "x", 1))
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [None] * 48, [float("inf")] * 48, rows[0][1][:20], rows[0][1][:20]]
    rows += [(1000 + k, v, 0, None, None) for k, v in enumerate(odd)]
    return rows + [(2000, rows[0][1], None, "x", 1), (2001, rows[0][1], rows[0][2], "x", 1), (2002, rows[0][1], rows[0][2], None, 1)]


def test_links_and_groups_match_all_pairs(spark, monkeypatch):
    rows = sample(400)
    docs = spark.createDataFrame(rows, SCHEMA)
    want = expected(rows, 0.93)
    assert sum(n for n, _ in want.values()) > 500
    for part in (vectors.PART, 20):  # also with buckets compared part by part
        monkeypatch.setattr(vectors, "PART", part)
        got = near_duplicates(docs).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_hashing_finds_nine_of_ten_pairs_at_the_threshold():
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    x, y = bucket_codes(a, 6, 4), bucket_codes(b, 6, 4)
    met = ((x[:, :, :1] == y).any(axis=2) | (y[:, :, :1] == x).any(axis=2)).any(axis=1)
    assert met.mean() > 0.99


def test_pairs_that_meet_in_a_bucket_both_only_probe_count_once():
    units, one = np.array([[1.0, 0.0], [1.0, 0.0]]), np.ones(2, np.int64)
    codes = np.array([[[1, 7, 9]], [[2, 9, 7]]])
    counts = [vectors.links(units, codes, 0 * one, one, place, 0.93)[0].tolist() for place in (1, 2, 7, 9)]
    assert counts == [[0, 0], [0, 0], [1, 1], [0, 0]]


def test_transform_keeps_lengths():
    x = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1))
    assert np.allclose(hadamard(hadamard(x)), x)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
