"""Near-duplicate documents by SimHash fingerprints and their Hamming distance.

Fingerprints that differ in at most ``radius`` of 64 bits agree in whole blocks
of bits, so documents are compared only within buckets of equal blocks.  A
bucket is compared bit-sliced: plane k holds bit k of all its fingerprints, 64
to a machine word.  One pass over the planes updates 64 distances per word
with carry-save counters that overflow beyond the radius, and a block of
comparisons is abandoned once every counter has overflowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmeld.llm.components import connected_components, join_groups
from erpmeld.llm.storage import stored

#: Where the 64 bits are cut into blocks; see bucket_masks.
CUTS = (0, 13, 26, 39, 52, 64)
#: Small buckets are compared together in blocks of about this many fingerprints.
BLOCK = 1024
#: The largest number of comparisons held in memory at once.
COMPARISONS = 1 << 24


def fingerprint(text: bytes | None, width: int = 3, seed: int = 42) -> int:
    """SimHash of the lower-cased text: bit k is set if it is in over half the shingles' hashes.

    A text of fewer than ``width`` words is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(width)), strict=False) if len(words) >= width else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), seed) for s in shingles), np.dtype("<u8"))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits in a long) of every document."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, width) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(tasks, f"doc_id {kind}, fingerprint long")


def bucket_masks(radius: int) -> list[int]:
    """Masks of which at least one keeps two fingerprints equal if they differ in ``radius`` bits or fewer."""
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(CUTS, CUTS[1:], strict=False)]
    if not 0 <= radius < len(blocks):
        raise ValueError(f"the radius must be below {len(blocks)}")
    masks = [sum(kept) for kept in combinations(blocks, len(blocks) - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions i < j of all fingerprints at most ``radius`` bits apart, in portions."""
    n = len(prints)
    size = -(-n // 64)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.zeros((64, size * 8), np.uint8)
    planes[:, : -(-n // 8)] = np.packbits(bits.T, axis=1, bitorder="little")
    planes = planes.view("<u8")
    flags = np.where(bits, ~np.uint64(0), np.uint64(0))
    counters = max(1, radius.bit_length())
    start = (1 << counters) - 1 - radius  # so that radius + 1 differences overflow
    step = max(1, min(n, COMPARISONS // (64 * size)))
    for at in range(0, n, step):
        asked, first = flags[at : at + step], at // 64
        shape = (len(asked), size - first)
        count = [np.full(shape, ~np.uint64(0) if start >> k & 1 else np.uint64(0)) for k in range(counters)]
        beyond = np.zeros(shape, np.uint64)
        for k in range(64):
            carry = planes[k, first:] ^ asked[:, k, None]
            for c in count:
                carry, c[...] = c & carry, c ^ carry
            beyond |= carry
            if k % 8 == 7 and (beyond == ~np.uint64(0)).all():
                break
        else:
            near = np.unpackbits((~beyond).view(np.uint8), axis=1, bitorder="little")
            i, j = np.nonzero(near)
            i, j = i + at, j + first * 64
            keep = (i < j) & (j < n)
            if keep.any():
                yield i[keep], j[keep]


def _linked(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint that has a close one, with the first of its group in this bucket."""
    parent = np.arange(len(prints))
    for i, j in close_pairs(prints, radius):
        join_groups(parent, i, j)
    moved = np.flatnonzero(parent != np.arange(len(prints)))
    return prints[moved], prints[parent[moved]]


def _compare(radius: int):
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; the open bucket is carried into the next batch."""
        held = [np.empty(0, np.int64)] * 3
        for batch in (*batches, None):
            if batch is not None:
                held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
            table, key, prints = held
            if not len(prints):
                continue
            starts = np.flatnonzero(np.r_[True, (table[1:] != table[:-1]) | (key[1:] != key[:-1])])
            done = len(prints) if batch is None else starts[-1]
            held = [h[done:] for h in held]
            sizes = np.diff(np.r_[starts[starts < done], done])
            full = sizes > 1
            prints, sizes = prints[:done][np.repeat(full, sizes)], sizes[full]
            ends, at, found = np.cumsum(sizes), 0, []
            while at < len(prints):
                k = np.searchsorted(ends, at + BLOCK, "right") - 1
                end = int(ends[max(k, np.searchsorted(ends, at, "right"))])
                found.append(_linked(prints[at:end], radius))
                at = end
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b"])

    return tasks


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3, radius: int = 2) -> DataFrame:
    """Every document with its ``fingerprint`` and ``component_id``.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links.  Null and empty
    texts share fingerprint 0 and link like any other.  Repeated rows stay
    repeated, a null id keeps its row, and an empty table gives an empty result.

    Equal fingerprints are one node of the graph, so copies cost nothing, and a
    bucket reports a spanning forest of its links instead of all pairs.
    """
    prints = stored(fingerprints(docs, id_column, text_column, width), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    masks = F.array(*(F.lit(m) for m in bucket_masks(radius)))
    rows = nodes.select("fingerprint", F.posexplode(masks).alias("bucket", "mask")).select(
        F.col("bucket").cast("long"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint"
    )
    sorted_rows = rows.repartition("bucket", "key").sortWithinPartitions("bucket", "key")
    groups = connected_components(sorted_rows.mapInArrow(_compare(radius), "a long, b long"))
    rooted = nodes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")
