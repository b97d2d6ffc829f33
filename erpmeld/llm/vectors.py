"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated at random (sign flips and fast Hadamard transforms) and
hashed to the closest of the 2 * d signed axes.  Two such hashes make a bucket
of one table.  Each vector lies in the bucket it hashes to and also probes the
next best ones; pairs that meet are verified by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmeld.llm.components import connected_components, join_groups
from erpmeld.llm.storage import stored

#: Vectors of one bucket that are compared in one go; larger buckets are compared part by part.
PART = 4000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Walsh-Hadamard transform of every row; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        a, b = np.moveaxis(x.reshape(rows, -1, 2, step), 2, 0)
        x = np.stack([a + b, a - b], axis=2).reshape(rows, width)
        step *= 2
    return x / np.sqrt(width)


def bucket_codes(vectors: np.ndarray, tables: int, probes: int, seed: int = 0) -> np.ndarray:
    """The best ``probes`` buckets of every vector in every table, its own first."""
    rng = np.random.default_rng(seed)
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    depth, codes = min(4, width), []
    for _ in range(tables):
        axes, sizes = [], []
        for _ in range(2):
            x = padded
            for _ in range(3):
                x = hadamard(x * rng.choice([-1.0, 1.0], width))
            top = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :depth]
            value = np.take_along_axis(x, top, axis=1)
            axes.append(2 * top + (value < 0))
            sizes.append(np.abs(value))
        pairs = list(product(range(depth), repeat=2))
        loss = np.stack([(sizes[0][:, 0] - sizes[0][:, i]) ** 2 + (sizes[1][:, 0] - sizes[1][:, j]) ** 2 for i, j in pairs], axis=1)
        code = np.stack([axes[0][:, i] * 2 * width + axes[1][:, j] for i, j in pairs], axis=1)
        codes.append(np.take_along_axis(code, np.argsort(loss, axis=1, kind="stable")[:, :probes], axis=1))
    return np.stack(codes, axis=1)


def _first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows of codes (pairs, tables, probes): the first table and bucket in which the pair meets."""
    none = np.iinfo(np.int64).max
    place = np.arange(a.shape[1], dtype=np.int64)[None] << 40
    first = np.full(len(a), none)
    for k in range(a.shape[2]):
        shared = (a[:, :, k, None] == b).any(axis=2)
        first = np.minimum(first, np.where(shared, place | a[:, :, k], none).min(axis=1))
    return first


def links(units: np.ndarray, codes: np.ndarray, parts: np.ndarray, copies: np.ndarray, place: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Verified links of one bucket: how many copies each vector links to, and its group here.

    A pair counts only in the bucket where it meets first.  When two parts of a
    bucket are compared, pairs within a part are left to that part's own turn.
    """
    n, across = len(units), len(np.unique(parts)) > 1
    count, parent = np.zeros(n, np.int64), np.arange(n)
    for at in range(0, n, 512):
        i, j = np.nonzero(units[at : at + 512] @ units.T >= threshold)
        i = i + at
        keep = i < j
        if across:
            keep &= parts[i] != parts[j]
        i, j = i[keep], j[keep]
        for k in range(0, len(i), 1 << 16):
            a, b = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
            here = _first_meeting(codes[a], codes[b]) == place
            a, b = a[here], b[here]
            np.add.at(count, a, copies[b])
            np.add.at(count, b, copies[a])
            join_groups(parent, a, b)
    return count, parent


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    tables: int = 6,
    probes: int = 4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Vectors link when their labels are equal and their cosine is at least
    ``threshold``.  Null labels, null or zero vectors and vectors with null or
    non-finite parts link with nothing.  ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id reachable, and ``kept``
    marks that one.  Equal vectors are one node with a count, so copies are never
    expanded to pairs.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("v")
    )
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fit = rows.where(F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    distinct = fit.groupBy("label", "v").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    kind = rows.schema["label"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, sizes = batch.column("v").flatten().to_numpy(), np.diff(batch.column("v").offsets.to_numpy())
            out = np.empty(len(sizes), object)
            starts = np.cumsum(sizes) - sizes
            for width in np.unique(sizes):  # vectors of different length never meet
                which = np.flatnonzero(sizes == width)
                x = flat[starts[which][:, None] + np.arange(width)]
                x = x / np.abs(x).max(axis=1, keepdims=True)
                codes = bucket_codes(x / np.linalg.norm(x, axis=1, keepdims=True), tables, probes, seed=int(width))
                out[which] = list(codes.reshape(len(which), -1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out.tolist(), pa.list_(pa.int64()))], [*batch.schema.names, "codes"])

    nodes = stored(distinct.mapInArrow(hashed, f"label {kind}, v array<double>, first long, copies long, codes array<long>"), "vectors")
    spots = nodes.select("first", "label", F.size("v").alias("width"), F.posexplode("codes").alias("k", "code")).select(
        "first", "label", "width", F.floor(F.col("k") / probes).cast("long").alias("table"), "code"
    )
    bucket = ["label", "width", "table", "code"]
    sizes = spots.groupBy(*bucket).agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART)
    placed = spots.join(sizes, bucket).withColumn("part", F.pmod(F.xxhash64("first"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    turn = placed.select("first", "table", "code", "part", F.xxhash64(*bucket, F.least("part", "other"), F.greatest("part", "other")).alias("turn"))
    work = turn.join(nodes.select("first", "v", "copies", "codes"), "first")

    def compare(table: pa.Table) -> pa.Table:
        first = table["first"].to_numpy()
        x = np.stack([np.asarray(v) for v in table["v"].to_pylist()])
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        codes = np.array(table["codes"].to_pylist(), np.int64).reshape(len(first), tables, probes)
        place = (table["table"][0].as_py() << 40) | table["code"][0].as_py()
        count, parent = links(x, codes, table["part"].to_numpy(), table["copies"].to_numpy(), place, threshold)
        found = np.flatnonzero(count)
        smallest = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(smallest, parent, first)
        return pa.table({"node": first[found], "linked": smallest[parent[found]], "n": count[found]})

    found = stored(work.groupBy("turn").applyInArrow(compare, "node long, linked long, n long"), "vector-links")
    groups = connected_components(found.select("node", "linked"))
    counts = found.groupBy(F.col("node").alias("of")).agg(F.sum("n").alias("n"))
    named = (
        nodes.select("label", "v", "first", "copies")
        .join(counts, F.col("first") == F.col("of"), "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select("label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "first").alias("component_id"))
    )
    return rows.join(named, ["label", "v"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
