"""Corpora as token-id files, compressed by one canonical Huffman code.

A corpus folder holds two Parquet tables, so any store that Spark can write to
will do and a lost task leaves no half-written file:

``code``
    One row per used id with the ``length`` of its code word.  Code words are
    canonical: sorted by length, then id, each is the one before plus one.
``blocks``
    The documents in ascending id order.  A row holds whole documents: their
    ``doc_ids`` and token counts ``n_tokens``, their ids as one bit stream
    ``bits`` (first bit highest), and ``checkpoints``, the bit offset of every
    ``STEP``-th id.  ``part`` and ``row`` give the order of the rows.

Decoding starts at all checkpoints of a row at once and looks code words up in
a table indexed by the next ``MAX_LENGTH`` bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpmeld.llm.storage import short_lived_shuffles, stored
from erpmeld.llm.tokens import ID, encoder, largest_id, portions

#: No code word is longer, so the decoding table has 2 ** 20 entries.
MAX_LENGTH = 20
#: Ids between two checkpoints.
STEP = 512
#: A row of ``blocks`` is closed once it holds so many ids.
ROW = 1 << 19


def code_lengths(counts: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """Lengths of an optimal prefix code with no word longer than ``limit`` (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit code words of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.float64)
    merged, weights = [], single
    for _ in range(limit - 1):
        packages = np.concatenate([single, weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)])
        order = np.argsort(packages, kind="stable")
        merged.append(order < len(single))
        weights = packages[order]
    taken = 2 * len(used) - 2
    for is_single in reversed(merged):
        singles = int(is_single[:taken].sum())
        lengths[used[:singles]] += 1
        taken = 2 * (taken - singles)
    lengths[used[:taken]] += 1
    return lengths


def code_words(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The used ids in canonical order and the code word of every id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.int64(1) << (MAX_LENGTH - lengths[order])
    words = np.zeros(len(lengths), np.int64)
    words[order] = (np.cumsum(steps) - steps) >> (MAX_LENGTH - lengths[order])
    return order, words


def encode_ids(ids: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit stream of ``ids``, of which there is at least one, and its checkpoints."""
    size = lengths[ids]
    ends = np.cumsum(size)
    starts = ends - size
    # A word lies in one or two neighbouring cells of 32 bits; words never overlap, so sums set their bits.
    at = starts >> 5
    placed = words[ids].astype(np.uint64) << (64 - (starts & 31) - size).astype(np.uint64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    cells = np.zeros((int(ends[-1]) >> 5) + 2, np.uint64)
    cells[at[first]] += np.add.reduceat(placed >> np.uint64(32), first)
    cells[at[first] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
    return cells.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], starts[::STEP]


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For every value of the next ``MAX_LENGTH`` bits: the id there times 32, plus its length."""
    order, _ = code_words(lengths)
    table = np.repeat(order << 5 | lengths[order], 1 << (MAX_LENGTH - lengths[order]))
    return np.concatenate([table, np.zeros((1 << MAX_LENGTH) - len(table), np.int64)])


def decode_ids(stream: bytes, checkpoints: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a bit stream; all stretches between checkpoints advance together."""
    raw = np.frombuffer(stream + bytes(4), np.uint8).astype(np.uint32)
    ahead = raw[:-3] << np.uint32(24) | raw[1:-2] << np.uint32(16) | raw[2:-1] << np.uint32(8) | raw[3:]
    at = np.array(checkpoints, np.int64)
    out = np.zeros((STEP, len(at)), np.int64)
    last = n - (len(at) - 1) * STEP  # ids after the last checkpoint
    for k in range(STEP if len(at) > 1 else last):
        if k == last:
            at = at[:-1]
        found = table[(ahead[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - MAX_LENGTH)]
        out[k, : len(at)] = found >> 5
        at = at + (found & 31)
    return out.T.reshape(-1)[:n].astype(ID)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, width: np.dtype) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, ``width`` bytes an id, the end id included."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in portions(batches, 1):
            ids, ends = encode(batch.column(1))
            data = np.insert(ids.astype(width), ends, end_id).tobytes()
            bounds = np.r_[0, ends + np.arange(1, len(ends) + 1)] * width.itemsize
            texts = [data[a:b] for a, b in pairwise(bounds.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "ids"])

    return docs.mapInArrow(tasks, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def id_counts(ids: DataFrame, width: np.dtype) -> np.ndarray:
    """How often every id occurs in the one column of ``ids``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), width))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    # One row per id of the vocabulary at most, so the counts fit the driver.
    totals = ids.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in totals), default=0) + 1, np.int64)
    for r in totals:
        counts[r.id] = r.n
    return counts


def coded_blocks(docs: DataFrame, lengths: np.ndarray, width: np.dtype) -> DataFrame:
    """Runs of whole documents in the order of ``docs``, as rows of ``blocks``."""
    _, words = code_words(lengths)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, names, parts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def block(type_: pa.DataType) -> pa.RecordBatch:
            bits, checkpoints = encode_ids(np.frombuffer(b"".join(parts), width), lengths, words)
            columns = {
                "part": pa.array([part], pa.int32()),
                "row": pa.array([row], pa.int64()),
                "doc_ids": pa.array([names], pa.list_(type_)),
                "n_tokens": pa.array([[len(p) // width.itemsize for p in parts]], pa.list_(pa.int64())),
                "bits": pa.array([bits], pa.binary()),
                "checkpoints": pa.array([checkpoints.tolist()], pa.list_(pa.int64())),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            type_ = batch.schema.field(0).type
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                names.append(name)
                parts.append(ids)
                held += len(ids) // width.itemsize
                if held >= ROW:
                    yield block(type_)
                    row, names, parts, held = row + 1, [], [], 0
        if parts:
            yield block(type_)

    return docs.mapInArrow(tasks, f"part int, row long, doc_ids array<{kind}>, n_tokens array<long>, bits binary, checkpoints array<long>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of all documents, each followed by ``end_id``, to the new folder ``path``.

    A null text counts as empty.  Null ids come first; rows with equal ids stay
    separate documents side by side.  Texts are tokenized where they are read;
    only their ids are put in order, two bytes each where the vocabulary allows.
    """
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    width = np.dtype("<u2") if max(largest_id(tokenizer), end_id) < 1 << 16 else ID
    ids = stored(tokenized(chosen, tokenizer, end_id, width), "token-ids")
    lengths = code_lengths(id_counts(ids.select("ids"), width))
    spark = docs.sparkSession
    with short_lived_shuffles(spark):
        rows = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
        spark.createDataFrame(rows, "id long, length int").coalesce(1).write.parquet(f"{path}/code")
        ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        coded_blocks(ordered, lengths, width).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """Every document of a corpus folder, decoded.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian, 32 bits each), or their unsigned CRC-32 as
    ``ids_crc32`` if ``checksums`` is set.
    """
    content, kind_of_content = ("ids_crc32", "long") if checksums else ("ids", "binary")
    lengths = np.zeros(0, np.int64)
    if code := spark.read.parquet(f"{path}/code").collect():
        lengths = np.zeros(max(r.id for r in code) + 1, np.int64)
        for r in code:
            lengths[r.id] = r.length
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                part, row, names, counts, bits, checkpoints = (c[k] for c in batch.columns)
                ends = np.cumsum(counts.values.to_numpy())
                ids = decode_ids(bits.as_py(), checkpoints.values.to_numpy(), int(ends[-1]), table).tobytes()
                starts = ends - counts.values.to_numpy()
                texts = [ids[a * ID.itemsize : b * ID.itemsize] for a, b in zip(starts, ends, strict=True)]
                columns = [pa.array([part.as_py()] * len(ends), pa.int32()), pa.array([row.as_py()] * len(ends), pa.int64()), names.values]
                contents = pa.array([crc32(x) for x in texts], pa.int64()) if checksums else pa.array(texts, pa.binary())
                columns += [pa.array(starts), counts.values, contents]
                yield pa.RecordBatch.from_arrays(columns, ["part", "row", "doc_id", "start", "n_tokens", content])

    documents = blocks.mapInArrow(decode, f"part int, row long, doc_id {kind}, start long, n_tokens long, {content} {kind_of_content}")
    sizes = blocks.select("part", "row", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    rows = sizes.select("part", "row", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("earlier")).join(parts, "part")
    return documents.join(rows, ["part", "row"]).select(
        "doc_id", (F.col("first") + F.col("earlier") + F.col("start")).alias("start"), "n_tokens", content
    )

