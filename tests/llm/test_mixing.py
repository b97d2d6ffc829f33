"""The mixing operator against targets and tilted rates computed in plain Python."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from erpmeld.llm.mixing import mix

SCHEMA = "doc_id long, text string, source string, size string, n string"


def targets(sizes: dict, share: float, weights: tuple, most: int) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    total, out, open_ = share * sum(sizes.values()), {}, set(names)
    while open_:
        rest = total - sum(out.values())
        part = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if part[s] > most * sizes[s]}
        if not full:
            return out | part
        out |= {s: most * sizes[s] for s in full}
        open_ -= full
    return out


def documents(n: int) -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for i in range(n):
        words = ["w"] * int(rng.lognormvariate(3, 1))
        source = rng.choice(["a", "a", "a", "a", "b", "c", "d", None, "é"])
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words), source, "other", None))
    return rows + [(n, None, "a", None, None), (n + 1, "", None, None, None), (n + 2, "   x", "only one", None, None)]


def test_sources_reach_their_targets(spark):
    rows = documents(600)
    rows += [(7, rows[7][1], rows[7][2], None, None)]  # a repeated row
    got = mix(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, *_ in rows]
    source_of = {i: s for i, _, s, *_ in rows}
    total: dict = {}
    for (_, _, s, *_), n in zip(rows, sizes, strict=True):
        total[s] = total.get(s, 0) + n
    want = targets(total, 1.5, (3, 1, 2), 2)
    assert sorted((r.doc_id, r.size) for r in got) == sorted((r[0], n) for r, n in zip(rows, sizes, strict=True))
    taken = dict.fromkeys(total, 0)
    for r in got:
        s = source_of[r.doc_id]
        assert r.source_size == total[s] and math.isclose(r.target, want[s], rel_tol=1e-9)
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 2
        taken[s] += r.taken
    for s in total:
        assert abs(taken[s] - want[s]) <= 3, s


def test_large_group_of_equal_sizes_gets_its_share_of_copies(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.when(F.col("id") < 4500, "a").otherwise("b").alias("source"))
    got = mix(docs, share=1.2).groupBy("target").agg(F.sum("taken").alias("taken")).collect()
    assert len(got) == 2
    for r in got:
        assert abs(r.taken - r.target) <= 0.005 * r.target


def test_short_documents_make_up_for_a_very_long_one(spark):
    docs = spark.range(501).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), F.when(F.col("id") == 0, 100_000).otherwise(400)).alias("text"), F.lit("a").alias("source"))
    got = mix(docs, share=0.75).agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).first()
    assert got.target == 225_000 and abs(got.taken - got.target) <= 200


def test_reruns_agree_and_empty_tables_work(spark):
    docs = spark.createDataFrame(documents(80), SCHEMA)
    first, again = (sorted(map(tuple, mix(d).collect()), key=str) for d in (docs, docs.repartition(5)))
    assert first == again
    assert mix(docs.limit(0)).count() == 0
    assert all(r.taken == 0 for r in mix(docs.where("text is null")).collect())
