"""A Merkle tree over a corpus, with the proof of every document.

Leaves stand in ascending order of their ids, one tree a language.  No leaf is
sorted for that: bitmaps record which ids a tree has, a directory adds up their
set bits, and the place of a leaf is the number of bits before its own.  Leaves
then go to arrays by place, 1024 to a task's array, which is hashed ten levels up
at once.  The roots of all trees are the leaves of one last tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpmeld.llm.storage import stored

#: Levels hashed at once, and the size of the arrays that this takes.
HEIGHT = 10
SLOTS = 1 << HEIGHT
#: Set bits of a directory entry are added up over this many entries at most.
FAN = 10

TREE_TYPE = "struct<name: string, copy: int>"
PROOF_TYPE = "array<struct<before: string, after: string>>"


def leaf_digest(columns: Iterable[str | Column]) -> Column:
    """SHA-256 in hex of the columns' values, each led by its length in bytes; null is a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 in hex of all siblings of a proof, level by level, left to right."""
    siblings = F.flatten(F.transform(proof, lambda level: F.array(level["before"], level["after"])))
    return F.sha2(F.array_join(siblings, ""), 256)


def _directory(entries: DataFrame, low: int, high: int) -> DataFrame:
    """Add ``before``, the set bits of the same tree in entries of smaller ``key``.

    Keys run from ``low`` to ``high``.  Entries are added up among at most 1024
    neighbours, and these sums in turn, however the ids are spread.
    """
    top = high - low < 1 << FAN
    entries = entries.withColumn("above", F.shiftright("key", FAN))
    near = Window.partitionBy("tree", *([] if top else ["above"])).orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    entries = entries.withColumn("before", F.coalesce(F.sum("bits_set").over(near), F.lit(0)))
    if top:
        return entries
    sums = entries.groupBy("tree", F.col("above").alias("key")).agg(F.sum("bits_set").alias("bits_set"))
    outer = _directory(sums, low >> FAN, high >> FAN).select("tree", F.col("key").alias("above"), F.col("before").alias("outer"))
    return entries.join(outer, ["tree", "above"]).withColumn("before", F.col("before") + F.col("outer"))


def with_places(leaves: DataFrame, low: int, high: int) -> DataFrame:
    """Add the ``slot`` of every row of (``tree``, ``number``) in its tree, and the tree's ``size``.

    Equal numbers of a tree share a slot.  Numbers run from ``low`` to ``high``.
    """
    leaves = leaves.withColumn("key", F.shiftright("number", 6))
    words = leaves.groupBy("tree", "key").agg(F.expr("bit_or(shiftleft(1L, int(number & 63)))").alias("bits"))
    words = stored(words.withColumn("bits_set", F.bit_count("bits").cast("long")), "id-bitmaps")
    sizes = words.groupBy("tree").agg(F.sum("bits_set").alias("size"))
    places = _directory(words, low >> 6, high >> 6).join(sizes, "tree").select("tree", "key", "bits", "before", "size")
    smaller = F.expr("bit_count(bits & ~shiftleft(-1L, int(number & 63)))")
    return leaves.join(places, ["tree", "key"]).withColumn("slot", F.col("before") + smaller).drop("key", "bits", "before")


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """The digests of an array of slots and of the levels above, as many as the tree of ``size`` nodes has."""
    levels = [digests]
    for _ in range(min(HEIGHT, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _array(table: pa.Table) -> tuple[list[int], list[list[str]]]:
    """The place of every row in its array of slots, and the levels over this array."""
    places = [slot % SLOTS for slot in table["slot"].to_pylist()]
    digests = [""] * (max(places) + 1)
    for place, digest in zip(places, table["digest"].to_pylist(), strict=True):
        digests[place] = digest
    return places, _levels(digests, table["size"][0].as_py())


def _parent(table: pa.Table) -> pa.Table:
    _, levels = _array(table)
    first = table.slice(0, 1)
    size = -(-first["size"][0].as_py() // SLOTS)
    values = [first["tree"], first["block"], pa.array([size], pa.int64()), pa.array([levels[-1][0]])]
    return pa.table(values, names=["tree", "slot", "size", "digest"])


def _with_siblings(table: pa.Table) -> pa.Table:
    places, levels = _array(table)
    before, after = [], []
    for place in places:
        for level in levels[:-1]:
            beside = place ^ 1
            before.append(level[beside] if place & 1 else "")
            after.append("" if place & 1 or beside == len(level) else level[beside])
            place >>= 1
    siblings = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    each = len(levels) - 1
    ends = pa.array(range(0, each * len(places) + 1, each) if each else [0] * (len(places) + 1), pa.int32())
    return table.append_column("siblings", pa.ListArray.from_arrays(ends, siblings))


def _hashed_up(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The given nodes (``tree``, ``slot``, ``size``, ``digest``), those ten levels up, and so on to the tops.

    ``most`` is the size of the largest tree.
    """
    tables = [nodes]
    while len(tables) == 1 or most > 1:
        blocks = tables[-1].select("tree", F.floor(F.col("slot") / SLOTS).alias("block"), "slot", "size", "digest")
        parents = blocks.groupBy("tree", "block").applyInArrow(_parent, f"tree {TREE_TYPE}, slot long, size long, digest string")
        tables.append(stored(parents, "tree-level"))
        most = -(-most // SLOTS)
    return tables


def _proven(tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first of ``tables`` with the columns that ``tops`` has for each tree, its ``proof`` led by the siblings below."""
    above = tops
    for nodes in reversed(tables[:-1]):
        blocks = nodes.withColumn("block", F.floor(F.col("slot") / SLOTS))
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema)
        blocks = blocks.groupBy("tree", "block").applyInArrow(_with_siblings, f"{columns}, siblings {PROOF_TYPE}")
        outer = above.select("tree", F.col("slot").alias("block"), F.col("proof").alias("outer"), "subroot", "root")
        joined = blocks.join(outer, ["tree", "block"])
        above = joined.withColumn("proof", F.concat("siblings", "outer")).drop("block", "siblings", "outer")
    return above


def merkle_proofs(leaves: DataFrame, id_column: str = "doc_id", tree_column: str = "lang", leaf_column: str = "leaf") -> DataFrame:
    """Every row of ``leaves`` with ``subroot``, ``root`` and ``proof``; see ``leaf_digest`` and ``folded``.

    One tree for each value of ``tree_column``, null first, holds its leaves by
    ascending integer id, null first.  Two nodes side by side become one, the last
    alone if it has no other.  ``proof`` lists the siblings level by level up to
    ``root``.  Exact repeats of a leaf are one leaf.  If different leaves share an
    id, the first by digest goes to the tree, the second to another one after it,
    and so on.  An empty table gives an empty result.
    """
    low, high = leaves.agg(F.min(id_column).cast("long"), F.max(id_column).cast("long")).first()
    low, high = max((low or 0) - 1, -(1 << 63)), high or 0
    kept = [c for c in leaves.columns if c not in (id_column, tree_column, leaf_column)]
    rows = leaves.select(
        F.struct(F.col(id_column).alias("id"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(kept))).alias("row"),
        F.col(tree_column).cast("string").alias("name"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(low).cast("long")).alias("number"),
        F.col(leaf_column).alias("digest"),
    )
    copy = F.dense_rank().over(Window.partitionBy("name", "number").orderBy("digest")) - 1
    rows = rows.withColumn("copy", copy).withColumn("tree", F.struct("name", "copy")).drop("name", "copy")
    placed = stored(with_places(stored(rows, "leaves"), low, high).drop("number"), "placed-leaves")
    most = placed.agg(F.max("size")).first()[0] or 0
    tables = _hashed_up(placed, most)

    subroots = tables[-1].select(F.col("tree").alias("member"), "digest")
    trees = subroots.count()
    last = stored(
        subroots.select(
            "member",
            F.struct(F.lit("").alias("name"), F.lit(0).alias("copy")).alias("tree"),
            (F.row_number().over(Window.orderBy("member")) - 1).cast("long").alias("slot"),
            F.lit(trees).cast("long").alias("size"),
            "digest",
        ),
        "subroots",
    )
    last_tables = _hashed_up(last, trees)
    top = last_tables[-1].select(
        "tree", "slot", F.array().cast(PROOF_TYPE).alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root")
    )
    members = _proven(last_tables, top).select(
        F.col("member").alias("tree"), F.lit(0).cast("long").alias("slot"), "proof", F.col("digest").alias("subroot"), "root"
    )
    return _proven(tables, stored(members, "subroot-proofs")).select(
        F.col("row.id").alias(id_column),
        F.col("tree.name").alias(tree_column),
        F.col("digest").alias(leaf_column),
        *(F.col(f"row.c{i}").alias(c) for i, c in enumerate(kept)),
        "subroot",
        "root",
        "proof",
    )
