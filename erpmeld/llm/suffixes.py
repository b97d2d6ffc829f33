"""Removal of byte strings that an earlier document already has, by suffix sorting.

A byte goes if a string of ``WIDTH`` bytes around it also starts in a document
with a smaller id.  Strings that may repeat are brought together by their anchor
and sorted as suffixes, deep-shallow: a multikey quicksort on eight bytes at a
time orders them down to a shallow depth, and blind tries order the groups that
still share a prefix but part after it.  Equal strings end up side by side, and the
smallest id among them decides.

An anchor can have more segments than one task should sort, such as a common
line between ever different neighbours.  Segments of such crowded anchors are cut
by the place that the anchor has in their strings, and the pieces meet by the
longer part that all their strings have in common, until none is crowded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmeld.llm.anchors import mixed, window_anchors
from erpmeld.llm.storage import stored, temporary_tables

#: Bytes in a string, and bytes in the grams that anchor it (two times eight).
WIDTH, GRAM = 50, 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that the quicksort orders by before the tries take over; a multiple of eight.
SHALLOW = 32
#: Bytes of text whose anchors meet in one slot.
SLOT = 32 << 20
#: Segments sorted together by one task.
SEGMENTS = 20_000
#: Distinct segments of one anchor that are still sorted together.
CROWDED = 5_000
#: Parts of the anchors whose segments are compared one after the other, so that only one part's shuffles take up disk.
PARTS = 4


class BlindTrie:
    """Orders strings of one length; nodes keep only where strings part, leaves keep the strings."""

    def __init__(self):
        self.root: list | None = None
        self.members: dict[bytes, list[int]] = {}

    def insert(self, text: bytes, member: int) -> None:
        """Leaves are ``[text, members]``, inner nodes ``[depth, {byte: node}]``."""
        if text in self.members:
            self.members[text].append(member)
            return
        leaf = [text, [member]]
        self.members[text] = leaf[1]
        if self.root is None:
            self.root = leaf
            return
        node = self.root
        while node[0].__class__ is int:  # walk down blindly: any leaf below shares the true branching depth
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        differ = int.from_bytes(node[0], "big") ^ int.from_bytes(text, "big")
        depth = len(text) - (differ.bit_length() + 7) // 8
        other, parent, node = node[0], None, self.root
        while node[0].__class__ is int and node[0] < depth:
            parent, node = node, node[1][text[node[0]]]
        if node[0].__class__ is int and node[0] == depth:
            node[1][text[depth]] = leaf
            return
        split = [depth, {other[depth]: node, text[depth]: leaf}]
        if parent is None:
            self.root = split
        else:
            parent[1][text[parent[0]]] = split

    def groups(self) -> Iterator[list[int]]:
        """The members of equal strings, in the order of the strings."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            if node[0].__class__ is int:
                stack.extend(node[1][b] for b in sorted(node[1], reverse=True))
            else:
                yield node[1]


def eight_bytes(text: bytes, order: str) -> np.ndarray:
    """The eight bytes that start at every place, as one number; ``order`` is ``<`` or ``>``."""
    return np.ndarray(max(0, len(text) - 7), f"{order}u8", text, strides=(1,)).astype(np.uint64)


def sort_suffixes(text: bytes, starts: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` ordered by the ``width`` bytes that follow, and the number of each one's class of equal strings."""
    if not len(starts):
        return starts, np.zeros(0, np.int64)
    eight = eight_bytes(text, ">")
    order, begins = starts.copy(), np.zeros(len(starts), bool)
    begins[0] = True
    tied = np.arange(len(starts))  # places in groups that the bytes so far leave undecided
    for depth in range(0, SHALLOW, 8):
        key = eight[order[tied] + depth]
        by = np.lexsort((key, np.cumsum(begins)[tied])) if depth else np.argsort(key)
        order[tied], key = order[tied[by]], key[by]
        begins[tied[1:]] |= key[1:] != key[:-1]
        tied = np.flatnonzero(~(begins & np.r_[begins[1:], True]))
    parts = np.zeros(len(order), bool)  # strings that differ from the one before, though their prefixes are equal
    for depth in (*range(SHALLOW, width - 8, 8), width - 8):
        key = eight[order[tied] + depth]
        parts[tied[1:]] |= key[1:] != key[:-1]
    edges = np.r_[np.flatnonzero(begins), len(order)]
    group = np.unique(np.cumsum(begins)[parts & ~begins]) - 1
    for a, n in zip(edges[group].tolist(), np.diff(edges)[group].tolist(), strict=True):
        trie = BlindTrie()
        for start in order[a : a + n].tolist():
            trie.insert(text[start + SHALLOW : start + width], start)
        at = a
        for members in trie.groups():
            order[at : at + len(members)] = members
            begins[at] = True
            at += len(members)
    return order, np.cumsum(begins) - 1


def earliest(segments: pa.Array, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings in each segment with one earliest owner: ``segment, begin, end, low``.

    ``low`` is the smallest owner of a segment that holds the same string.
    """
    sizes = pc.binary_length(segments).to_numpy().astype(np.int64)
    windows = sizes - WIDTH + 1
    first = np.cumsum(windows) - windows
    segment = np.repeat(np.arange(len(sizes)), windows)
    inside = np.arange(len(segment)) - first[segment]
    starts = inside + (np.cumsum(sizes) - sizes)[segment]
    order, classes = sort_suffixes(b"".join(segments.to_pylist()), starts)
    back = np.empty(sizes.sum(), np.int64)
    back[starts] = np.arange(len(starts))
    place = back[order]
    low = np.empty(len(starts), np.int64)
    if len(starts):
        lowest = np.minimum.reduceat(owners[segment[place]], np.flatnonzero(np.r_[True, classes[1:] != classes[:-1]]))
        low[place] = lowest[classes]
    begin = np.flatnonzero((inside == 0) | np.r_[True, low[1:] != low[:-1]][: len(low)])
    end = np.r_[begin[1:], len(low)][: len(begin)]
    return segment[begin], inside[begin], inside[begin] + end - begin, low[begin]


def gram_hashes(text: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes that start at every place."""
    eight = eight_bytes(text, "<")
    return mixed(eight[:-8] * _FACTOR + eight[8:])


def byte_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of the strings of ``WIDTH`` bytes in a text, one for each run of neighbours that share it, and the runs' edges."""
    lowest = window_anchors(gram_hashes(text), WIDTH - GRAM + 1).view(np.int64)
    edges = np.flatnonzero(lowest[1:] != lowest[:-1]) + 1
    edges = np.concatenate([[0], edges, [len(lowest)]]) if len(lowest) else np.zeros(1, np.int64)
    return lowest[edges[:-1]], edges


def _lists(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The distinct keys in order, and for each the list of its ``values``, which keep their order."""
    by = np.argsort(keys, kind="stable")
    found, begins = np.unique(keys[by], return_index=True)
    offsets = pa.array(np.r_[begins, len(keys)], pa.int32())
    return found, [pa.ListArray.from_arrays(offsets, pa.array(v[by], pa.int64())) for v in values]


def _tied(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors that occur more than once, and two places for each such anchor."""
    by = np.argsort(anchors, kind="stable")
    same = np.r_[False, anchors[by][1:] == anchors[by][:-1], False][: len(by) + 1]
    before, after = same[:-1], same[1:]
    second = before & ~np.r_[False, before[:-1]][: len(by)]
    return by[before | after], by[(after & ~before) | second]


def shared_anchors(texts: DataFrame) -> DataFrame:
    """``doc_id`` and those of its ``anchors`` that another document has too.

    Anchors travel as lists, one for each of many slots, and meet in their slot.
    Those that already meet within a batch of documents are known to be shared:
    two of them go to the slot, to tell documents elsewhere, and all others past
    it to slots below zero, so a passage that many documents hold fills no slot.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = size // SLOT + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(byte_anchors(text.as_py() or b"")[0]) for text in batch.column(1).cast(pa.binary())]
            anchors = np.concatenate([*found, np.empty(0, np.int64)])
            docs = np.repeat(batch.column(0).to_numpy(), [len(x) for x in found])
            slot = (mixed(anchors.view(np.uint64)) % np.uint64(slots)).astype(np.int64)
            tied, tellers = _tied(anchors)
            past = np.zeros(len(anchors), bool)
            past[tied] = True
            past[tellers] = False
            slot[past] = -1 - (mixed(anchors.view(np.uint64) + mixed(docs.view(np.uint64)))[past] % np.uint64(slots)).astype(np.int64)
            keys, lists = _lists(slot, docs, anchors)
            yield pa.RecordBatch.from_arrays([pa.array(keys), *lists], ["slot", "docs", "anchors"])

    def meet(table: pa.Table) -> pa.Table:
        docs, anchors = (table[c].combine_chunks().flatten().to_numpy() for c in ("docs", "anchors"))
        if table["slot"][0].as_py() >= 0:
            tied, _ = _tied(anchors)
            docs, anchors = docs[tied], anchors[tied]
        ends = pa.array([0, len(docs)], pa.int32())
        return pa.table([pa.ListArray.from_arrays(ends, pa.array(x)) for x in (docs, anchors)], ["docs", "anchors"])

    dealt = texts.mapInArrow(deal, "slot long, docs array<long>, anchors array<long>")
    met = dealt.groupBy("slot").applyInArrow(meet, "docs array<long>, anchors array<long>")
    pairs = met.selectExpr("inline(arrays_zip(docs, anchors))")
    return pairs.groupBy(F.col("docs").alias("doc_id")).agg(F.collect_list("anchors").alias("anchors"))


def segments(texts: DataFrame) -> DataFrame:
    """Stretches of neighbouring strings with one shared anchor: ``doc_id, at, anchor, segment``."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at, keys, parts = [], [], [], []
            for row, (text, anchors) in enumerate(zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True)):
                text = text.as_py()
                lowest, edges = byte_anchors(text)
                known = np.sort(anchors.values.to_numpy())
                shared = known[np.minimum(np.searchsorted(known, lowest), len(known) - 1)] == lowest
                begin = edges[:-1][shared]
                rows.append(np.full(len(begin), row))
                at.append(begin)
                keys.append(lowest[shared])
                parts += [text[a : b + WIDTH - 1] for a, b in zip(begin.tolist(), edges[1:][shared].tolist(), strict=True)]
            rows, at, keys = (pa.array(np.concatenate([*x, np.empty(0, np.int64)]), pa.int64()) for x in (rows, at, keys))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), at, keys, pa.array(parts, pa.binary())], ["doc_id", "at", "anchor", "segment"])

    shared = stored(shared_anchors(texts), "shared-anchors").withColumnRenamed("doc_id", "of")
    near = texts.join(shared, F.col("doc_id") == F.col("of")).select("doc_id", "text", "anchors")
    return near.mapInArrow(tasks, "doc_id long, at long, anchor long, segment binary")


def _runs(table: pa.Table) -> pa.Table:
    """Each distinct segment's strings as runs of one earliest owner.

    Equal strings have equal anchors, so a segment alone under its anchor has nothing to be sorted with.
    """
    anchors, firsts, lasts = (table[c].to_numpy() for c in ("anchor", "first", "last"))
    _, which, size = np.unique(anchors, return_inverse=True, return_counts=True)
    alone = np.flatnonzero(size[which] == 1)
    several = np.flatnonzero(size[which] > 1)
    whole = pc.binary_length(table["segment"].take(pa.array(alone))).to_numpy() - WIDTH + 1
    row, *found = earliest(table["segment"].take(pa.array(several)).combine_chunks(), firsts[several])
    rows = np.concatenate([alone, several[row]])
    runs = [np.concatenate(x) for x in zip((np.zeros(len(alone), np.int64), whole, firsts[alone]), found, strict=True)]
    known = runs[-1] < lasts[rows]
    at = pa.array(rows[known])
    columns = [table["anchor"].take(at), table["key"].take(at), *(pa.array(x[known], pa.int64()) for x in runs)]
    return pa.table(columns, ["anchor", "key", "begin", "end", "low"])


def pieces(segment: bytes, gram: int, span: int) -> Iterator[tuple[int, int, bytes]]:
    """A segment cut into pieces whose strings have ``gram`` at ``span`` neighbouring places: ``begin, anchor, piece``.

    The new anchor stands for all bytes that the strings of a piece have in common,
    so equal strings still meet.  With a span of one these are the whole string.
    """
    begins = np.arange(len(segment) - WIDTH + 1)
    grams = np.flatnonzero(gram_hashes(segment).view(np.int64) == gram)
    at = grams[np.searchsorted(grams, begins)]
    part = (at - begins) // span
    edges = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (part[1:] != part[:-1]), True])
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        low = int(part[begin]) * span
        high = min(low + span - 1, WIDTH - GRAM)
        common = segment[at[begin] - low : at[begin] - high + WIDTH]
        anchor = blake2b(common, digest_size=8, salt=bytes([low])).digest()
        yield begin, int.from_bytes(anchor, "little", signed=True), segment[begin : end + WIDTH - 1]


def cut(crowded: DataFrame, span: int) -> DataFrame:
    """The :func:`pieces` of segments, each with the ``anchor`` and ``key`` of its segment."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (row, *piece)
                for row, (gram, segment) in enumerate(zip(batch["gram"].to_pylist(), batch["segment"].to_pylist(), strict=True))
                for piece in pieces(segment, gram, span)
            ]
            rows, begin, inner, parts = zip(*found, strict=True) if found else [()] * 4
            whole = [batch[c].take(pa.array(rows, pa.int64())) for c in kept]
            columns = [*whole, pa.array(begin, pa.int64()), pa.array(inner, pa.int64()), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "at", "inner", "segment"])

    kept = ["anchor", "key", "gram", "first", "last"]
    longs = ", ".join(f"{c} long" for c in (*kept, "at", "inner"))
    return crowded.select(*kept, "segment").mapInArrow(tasks, f"{longs}, segment binary")


def string_owners(distinct: DataFrame, span: int = WIDTH - GRAM + 1) -> DataFrame:
    """Runs of strings with one earliest owner: ``anchor, key, begin, end, low``.

    ``distinct`` has every segment once, with the ``first`` and ``last`` document that
    hold it and the ``gram`` that its strings share, which stands at ``span`` places in
    them.  Runs that no document before the last one owns are left out.
    """
    crowded = stored(distinct.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED).select("anchor"), "crowded-anchors")
    turns = max(1, -(-distinct.count() // SEGMENTS))
    few = distinct.join(crowded, "anchor", "left_anti").drop("gram")
    runs = few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(turns))).applyInArrow(_runs, "anchor long, key long, begin long, end long, low long")
    if span == 1 or crowded.isEmpty():
        return runs

    less = -(-span // 4)
    many = stored(cut(distinct.join(crowded, "anchor", "left_semi"), less), "pieces").withColumn("inner_key", F.xxhash64("segment"))
    again = many.groupBy("gram", F.col("inner").alias("anchor"), F.col("inner_key").alias("key"), "segment").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    # Stored, so that the join deals a piece of very many segments to several tasks.
    owned = stored(string_owners(stored(again, "distinct-pieces"), less), "piece-owners").withColumnsRenamed({"anchor": "inner", "key": "inner_key"})
    found = many.select("anchor", "key", "at", "inner", "inner_key").join(owned, ["inner", "inner_key"])
    return runs.union(found.select("anchor", "key", F.col("at") + F.col("begin"), F.col("at") + F.col("end"), "low"))


def met_spans(cells: DataFrame) -> DataFrame:
    """``doc_id, a, b`` as of :func:`known_spans`, where all segments of an anchor meet in one task.

    Copies of a segment are sorted as one, and each takes the runs found.
    """
    sort = _runs

    def meet(table: pa.Table) -> pa.Table:
        docs, at, anchors, keys = (table[c].to_numpy() for c in ("doc_id", "at", "anchor", "key"))
        by = np.lexsort((docs, keys, anchors))
        docs, at, anchors, keys = docs[by], at[by], anchors[by], keys[by]
        begins = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (keys[1:] != keys[:-1])])
        copies = np.diff(np.r_[begins, len(by)])
        segment = table["segment"].take(pa.array(by[begins]))
        columns = [pa.array(x) for x in (anchors[begins], np.arange(len(begins)), docs[begins], docs[begins + copies - 1])]
        runs = sort(pa.table([*columns, segment], ["anchor", "key", "first", "last", "segment"]))
        of, begin, end, low = (runs[c].to_numpy() for c in ("key", "begin", "end", "low"))
        run = np.repeat(np.arange(len(of)), copies[of])
        row = np.arange(len(run)) + (begins[of] - np.cumsum(copies[of]) + copies[of])[run]
        known = low[run] < docs[row]
        run, row = run[known], row[known]
        return pa.table([pa.array(x) for x in (docs[row], at[row] + begin[run], at[row] + end[run])], ["doc_id", "a", "b"])

    return cells.groupBy("turn").applyInArrow(meet, "doc_id long, a long, b long")


def common_spans(cells: DataFrame) -> DataFrame:
    """``doc_id, a, b`` as of :func:`known_spans`, however many segments an anchor has."""
    distinct = cells.groupBy("anchor", "key", "segment").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    owners = stored(string_owners(stored(distinct.withColumn("gram", F.col("anchor")), "distinct-segments")), "string-owners")
    found = cells.select("doc_id", "at", "anchor", "key").join(owners, ["anchor", "key"]).where("low < doc_id")
    return found.select("doc_id", (F.col("at") + F.col("begin")).alias("a"), (F.col("at") + F.col("end")).alias("b"))


def known_spans(cells: DataFrame) -> DataFrame:
    """``doc_id, a, b``: runs of strings in each document, from start to start, that an earlier one has."""
    counts = cells.groupBy("anchor").agg(F.count("*").alias("n"))
    common = stored(counts.where(F.col("n") > CROWDED).select("anchor"), "common-anchors")
    turns = PARTS * (cells.count() // (PARTS * SEGMENTS) + 1)
    cells = cells.withColumn("turn", F.pmod(F.xxhash64("anchor"), F.lit(turns)))
    ways = [(met_spans, "left_anti")] + ([] if common.isEmpty() else [(common_spans, "left_semi")])
    spans = []
    for way, kind in ways:
        for part in range(PARTS):
            some = cells.where(F.col("turn") % PARTS == part).join(common, "anchor", kind)
            with temporary_tables(cells.sparkSession):
                spans.append(stored(way(some), "known-runs", keep=True))
    return reduce(DataFrame.union, spans)


def remove_known_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    Texts are taken as UTF-8, null as empty.  Strings are judged on the input and
    never cross documents; ``n_spans`` counts the maximal removed runs.  Rows that
    share an id do not count as earlier than one another, and rows without id
    are left whole.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    with temporary_tables(docs.sparkSession):
        cells = stored(segments(texts.where("doc_id is not null")), "segments").withColumn("key", F.xxhash64("segment"))
        spans = known_spans(cells).groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("spans"))
        spans = stored(spans, "known-strings", keep=True)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                text = text.as_py() or b""
                edges = np.zeros(len(text) + 1, np.int32)
                if found.is_valid:
                    np.add.at(edges, found.values.field("a").to_numpy(), 1)
                    np.add.at(edges, found.values.field("b").to_numpy() + WIDTH - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if found.is_valid else text
                rows.append((len(text), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]][: len(gone)]).sum()), kept))
            values = zip(*rows, strict=True) if rows else [()] * 4
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v, k) for v, k in zip(values, kinds, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(spans.withColumnRenamed("doc_id", "of"), F.col("doc_id") == F.col("of"), "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(tasks, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
