"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from erpmeld.llm import manifest


def _h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, for every node, what stands before and after it on each level."""
    places, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, place in zip(proofs, places, strict=True):
            pair = nodes[place // 2 * 2 : place // 2 * 2 + 2]
            proof.append((pair[0], "") if place % 2 else ("", "".join(pair[1:])))
        places = [p // 2 for p in places]
        nodes = [_h("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def _expected(leaves: dict[int, tuple[str | None, str]]) -> dict[int, tuple]:
    trees = defaultdict(list)
    for number in sorted(leaves):
        trees[leaves[number][0]].append(number)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    built = {name: _tree([leaves[n][1] for n in trees[name]]) for name in names}
    root, last = _tree([built[name][0] for name in names])
    return {
        number: (built[name][0], root, proof + outer)
        for name, outer in zip(names, last, strict=True)
        for number, proof in zip(trees[name], built[name][1], strict=True)
    }


@pytest.mark.parametrize("spread", [1, 1_000, 1 << 52])
def test_proofs_match_a_plain_tree(spark, spread):
    """Trees of one leaf, of some, and of more than one array of slots; ids dense and far apart, also negative."""
    draw = random.Random(spread)
    numbers = draw.sample(range(-1_300, 1_300), 2_400)
    leaves = {n * spread: (None if n % 50 == 0 else "de" if n % 7 == 0 else "en", _h(str(n))) for n in numbers}
    leaves[numbers[0] * spread] = ("é", _h("alone"))
    rows = [(n, *leaf, f"{n}!") for n, leaf in leaves.items()]
    proven = manifest.merkle_proofs(spark.createDataFrame(rows, "doc_id long, lang string, leaf string, tree string"))
    assert proven.columns == ["doc_id", "lang", "leaf", "tree", "subroot", "root", "proof"]
    got = {r.doc_id: r for r in proven.withColumn("folded", manifest.folded("leaf", "proof")).collect()}
    for number, (subroot, root, proof) in _expected(leaves).items():
        row = got[number]
        assert (row.subroot, row.root, [tuple(p) for p in row.proof], row.folded) == (subroot, root, proof, root)
        assert row.tree == f"{number}!" and row.lang == leaves[number][0]


def test_leaf_digest_tells_null_from_text(spark):
    row = spark.range(1).select(
        manifest.leaf_digest([F.lit(12), F.lit(None), F.lit("é-")]).alias("one"),
        manifest.leaf_digest([F.lit(12), F.lit("-"), F.lit("é-")]).alias("other"),
    ).first()
    assert row.one == _h("2:12-3:é-") and row.other == _h("2:121:-3:é-")


def test_changed_row_leads_elsewhere(spark):
    leaves = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proven = manifest.merkle_proofs(leaves)
    changed = F.when(F.col("doc_id") == 3, F.sha2(F.lit("x"), 256)).otherwise(F.col("leaf"))
    bad = proven.where(manifest.folded(changed, "proof") != F.col("root"))
    assert [r.doc_id for r in bad.collect()] == [3]


def test_odd_rows(spark):
    """Null and repeated ids each lead to the root; exact repeats are one leaf."""
    a, b, c, d = map(_h, "abcd")
    rows = [(1, "en", a), (1, "en", a), (1, "en", b), (None, "en", c), (None, None, d)]
    proven = manifest.merkle_proofs(spark.createDataFrame(rows, "doc_id long, lang string, leaf string"))
    got = proven.withColumn("folded", manifest.folded("leaf", "proof")).collect()
    first, second = sorted((a, b))
    root, _ = _tree([d, _h(c + first), second])
    assert len(got) == 5 and {(r.root, r.folded) for r in got} == {(root, root)}
    assert manifest.merkle_proofs(proven.select("doc_id", "lang", "leaf").limit(0)).count() == 0
