"""Packing tokenized documents into training sequences of fixed capacity.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared lengths, what attention within documents costs).  Pieces are placed
longest first; among the open sequences with room in all three, the one that
fits best takes the piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmeld.llm.storage import stored
from erpmeld.llm.tokens import ID, encoder, portions

#: Pieces packed together; the last sequences of each group are the only ones left part empty.
GROUP = 8192


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document as pieces of at most ``capacity`` tokens, an end id included.

    Only longer documents are cut: into full pieces, after a first one that may
    be shorter.  A null text counts as empty and is one piece with the end id.
    """

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], ID).tobytes()
        for batch in portions(batches, 1):
            rows, values = [], []
            found, ends = encode(batch.column(1))
            for row, (first, last) in enumerate(pairwise([0, *ends.tolist()])):
                ids = found[first:last].tobytes() + end
                n = len(ids) // ID.itemsize
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    values.append((k, a, b - a, crc32(ids[a * ID.itemsize : b * ID.itemsize])))
            piece, *rest = np.array(values, np.int64).reshape(-1, 4).T
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece.astype(np.int32)), *map(pa.array, rest)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_column].dataType.simpleString()
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(tasks, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacities: tuple[int, int, int], rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there.

    A piece demands (length, 1, length squared) of ``capacities``.  Dimensions
    weigh as much as all pieces together demand of them.  ``norm`` takes the bin
    whose weighted residual after placing is smallest; ``dot`` the one whose free
    room and the demand have the largest weighted dot product.
    """
    whole = np.array(capacities, np.int64)
    demand = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(np.int64)
    if (demand > whole).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    weight = (demand / whole).sum(axis=0) ** 2
    weight = weight / max(weight.sum(), 1e-300) / whole.astype(float) ** 2
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free, names, used, opened = np.empty((0, 3), np.int64), np.empty(0, np.int64), 0, 0
    least = demand.min(axis=0) if len(lengths) else whole
    for i in np.argsort(-lengths, kind="stable"):
        need = demand[i]
        left = free[:used] - need
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            score = (left[fits] ** 2.0) @ weight if rule == "norm" else -(free[fits] * need.astype(float)) @ weight
            k = fits[score.argmin()]
        else:
            if used == len(free):  # forget full bins, then make room
                open_ = (free[:used] >= least).all(axis=1)
                free, names = free[:used][open_], names[:used][open_]
                used = len(free)
                more = max(256, used)
                free, names = np.concatenate([free, np.zeros((more, 3), np.int64)]), np.concatenate([names, np.zeros(more, np.int64)])
            k, used = used, used + 1
            free[k], names[k], opened = whole, opened, opened + 1
        bins[i], offsets[i] = names[k], whole[0] - free[k, 0]
        free[k] -= need
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, max_documents: int | None = None, max_cost: int | None = None, rule: str = "norm") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` each is placed at.

    ``pieces`` needs a ``length`` of 1 to ``capacity``.  A limit left out never
    binds.  Full pieces are sequences of their own.  The others are dealt at
    random into groups of about ``GROUP`` pieces that tasks pack on their own,
    which costs less than one sequence per group.
    """
    limits = capacity, max_documents or capacity, max_cost or capacity**2
    rows = stored(pieces, "pieces").withColumn("row", F.monotonically_increasing_id())
    full = rows.where(F.col("length") == capacity).select("*", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = rows.where(F.col("length") != capacity)
    groups = max(1, -(-rest.count() // GROUP))
    placed = rest.withColumn("sequence_id", F.pmod(F.xxhash64("row"), F.lit(groups))).withColumn("offset", F.lit(0).cast("long"))

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        bins, offsets = best_fit(group["length"].to_numpy(), limits, rule)
        sequences = group["sequence_id"].to_numpy() * (1 << 32) + bins
        for name, values in (("sequence_id", sequences), ("offset", offsets)):
            group = group.set_column(group.column_names.index(name), name, pa.array(values, pa.int64()))
        return group

    return full.union(placed.groupBy("sequence_id").applyInArrow(place, placed.schema)).drop("row")
