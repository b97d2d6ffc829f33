"""Removal of passages that repeat within or across documents.

A window of ``WIDTH`` words that occurs anywhere else marks all its words for
removal.  Counts over the whole corpus confirm which windows recur.  Documents
are dealt to portions, and every portion keeps one place of each recurring
window it holds.  The words there make the phrases of the portion's own
Aho-Corasick automaton, which finds all other places when the portion's
documents are streamed through it.  Documents without any anchor that another
place has can hold no recurring window and are spared the automaton.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import compress, count

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpmeld.llm.anchors import mixed, run_hashes, window_anchors
from erpmeld.llm.storage import stored

#: Words in a window, and words in the grams that anchor it; shorter grams recur by chance in a large corpus.
WIDTH, GRAM = 35, 12
#: Words in a phrase of an automaton: laid end to end, one lies whole in every window.
PHRASE = (WIDTH + 1) // 2
#: Words of the documents that share an automaton, on average.
PORTION = 250_000
#: An anchor with more than this fraction of all places is looked up by broadcast; fewer than 1 / HOT can be.
HOT = 0.001


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, alike on all machines."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    width = int(sizes.max(initial=0))
    if width <= 64:
        table = np.array(words, f"S{-(-width // 8) * 8 or 8}").view("<u8").reshape(len(words), -1)
        codes = sizes.astype(np.uint64)
        for k, column in enumerate(table.T):  # padding stays out, so a word's hash does not depend on its neighbours
            codes = np.where(sizes > 8 * k, mixed(codes + column), codes)
        return codes
    codes = np.empty(len(words), np.uint64)
    long = sizes > 64
    codes[~long] = word_codes([w for w in words if len(w) <= 64])
    codes[long] = [int.from_bytes(sha256(w).digest()[:8], "little") for w in words if len(w) > 64]
    return codes


def repeated_anchors(places: DataFrame) -> DataFrame:
    """``key`` and the ``anchors`` of its windows that occur at two places or more.

    Frequent anchors are looked up where their places lie, so that none gathers in one task.
    """
    places = places.select("key", F.explode("anchors").alias("anchor"))
    often = stored(places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchor-counts")
    total = often.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(often.where(F.col("n") > HOT * total).select("anchor"))
    found = places.join(hot, "anchor", "left_semi").unionByName(places.join(hot, "anchor", "left_anti").join(often.select("anchor"), "anchor"))
    return found.groupBy("key").agg(F.collect_set("anchor").alias("anchors"))


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def anchor_places(texts: DataFrame) -> DataFrame:
    """``key``, ``n_words`` and the ``anchors`` of a text's windows, one for each place."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                grams = run_hashes(word_codes(words), GRAM) if len(words) >= WIDTH else np.empty(0, np.uint64)
                found.append(grams[np.isin(grams, np.unique(window_anchors(grams, WIDTH - GRAM + 1)))].view(np.int64))
                sizes.append(len(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), _lists(found, pa.int64())], ["key", "n_words", "anchors"])

    return texts.mapInArrow(tasks, "key long, n_words long, anchors array<long>")


def repeated_windows(texts: DataFrame, anchors: DataFrame, portion: Column) -> DataFrame:
    """``key`` and ``starts``: one place in each portion of every window that recurs in the corpus.

    Windows are equal if their 64-bit hashes are.
    """

    def places(documents: pa.Table, known: pa.Table) -> pa.Table:
        marked = {k.as_py(): a.values.to_numpy().view(np.uint64) for k, a in zip(known["key"], known["anchors"], strict=True)}
        keys, starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for key, text in zip(documents["key"].to_pylist(), documents["text"].cast(pa.binary()), strict=True):
            if key in marked:
                codes = word_codes(text.as_py().split())
                lowest = window_anchors(run_hashes(codes, GRAM), WIDTH - GRAM + 1)
                at = np.flatnonzero(np.isin(lowest, marked[key]))
                keys.append(np.full(len(at), key))
                starts.append(at.astype(np.int32))
                hashes.append(run_hashes(codes, WIDTH)[at].view(np.int64))
        found = np.concatenate(hashes)
        _, first, count = np.unique(found, return_index=True, return_counts=True)
        order = np.argsort(first)
        first = first[order]
        return pa.table({"key": np.concatenate(keys)[first], "start": np.concatenate(starts)[first], "hash": found[first], "n": count[order]})

    # However often a window occurs, each portion passes on one row of it.
    together = texts.groupBy(portion.alias("portion")).cogroup(anchors.groupBy(portion.alias("portion")))
    windows = stored(together.applyInArrow(places, "key long, start int, hash long, n long"), "windows")
    often = windows.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash")
    return windows.join(often, "hash").groupBy("key").agg(F.collect_list("start").alias("starts"))


def phrase_starts(starts: np.ndarray) -> Iterator[int]:
    """Where to cut phrases so that each window at the sorted ``starts`` holds a whole one."""
    edges = np.flatnonzero(np.diff(starts) > 1)
    for first, last in zip(starts[np.r_[0, edges + 1]], starts[np.r_[edges, len(starts) - 1]], strict=True):
        yield from range(int(first), int(last) + PHRASE, PHRASE)


def covered_words(documents: list[tuple[list[bytes], np.ndarray]]) -> list[np.ndarray]:
    """For each document's words: whether a recurring window covers them.

    With its words, a document brings the starts of the recurring windows that
    it stands for.  The automaton finds their phrases in all documents; a window
    around a phrase counts if it equals one of the given ones.
    """
    ids: dict[bytes, int] = defaultdict(count(1).__next__)
    coded = [tuple(map(ids.__getitem__, words)) for words, _ in documents]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    given = [np.empty(0, np.uint64)]
    for code, (_, starts) in zip(coded, documents, strict=True):
        if len(starts):
            given.append(run_hashes(np.array(code, np.uint64), WIDTH)[starts])
            for s in phrase_starts(np.sort(starts)):
                automaton.add_word(code[s : s + PHRASE])
    if len(automaton) == 0:
        return [np.zeros(len(c), bool) for c in coded]
    automaton.make_automaton()
    recurring, out = np.unique(np.concatenate(given)), []
    for code in coded:
        ends = np.array([end for end, _ in automaton.iter(code)] if len(code) >= WIDTH else [], np.int64)
        edge = np.zeros(len(code) + 1, np.int64)
        if len(ends):
            near = np.zeros(len(code) + 2, np.int64)
            np.add.at(near, np.maximum(ends + 1 - WIDTH, 0), 1)
            np.add.at(near, ends + 2 - PHRASE, -1)
            around = np.flatnonzero(np.cumsum(near)[: len(code) - WIDTH + 1])
            hashes = run_hashes(np.array(code, np.uint64), WIDTH)[around]
            around = around[recurring[np.minimum(np.searchsorted(recurring, hashes), len(recurring) - 1)] == hashes]
            edge[around] += 1
            edge[around + WIDTH] -= 1
        out.append(np.cumsum(edge[:-1]) > 0)
    return out


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text``, ``n_words``, ``n_removed``, ``kept_sha256`` and the input ``row`` without its text.

    Every word covered by a window of ``WIDTH`` words that also starts at another
    place, in the same document or not, is removed; windows are judged on the
    input, so no occurrence is spared.  ``text`` is as it was if nothing was
    removed, else the kept words joined by single spaces; ``kept_sha256`` is the
    checksum of the joined words in either case.  Null and empty texts have no
    words; every row is a text of its own, also where ids repeat or are null.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_column))
    numbered = docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_column).alias("doc_id"), row.alias("row"), F.col(text_column).alias("text"))
    numbered = stored(numbered, "numbered-texts")
    texts = numbered.select("key", "text")
    places = stored(anchor_places(texts), "anchors")
    portions = (places.agg(F.sum("n_words")).first()[0] or 0) // PORTION + 1
    portion = F.pmod(F.xxhash64("key"), F.lit(portions))
    anchors = stored(repeated_anchors(places), "repeated-anchors")
    # Documents that share an anchor but stand for no window themselves have null starts.
    found = stored(anchors.select("key").join(repeated_windows(texts, anchors, portion), "key", "left"), "repeated-windows")

    def cut(documents: pa.Table, windows: pa.Table) -> pa.Table:
        starts = {k.as_py(): np.array(s.as_py() or [], np.int64) for k, s in zip(windows["key"], windows["starts"], strict=True)}
        words = [(t.as_py() or b"").split() for t in documents["text"].cast(pa.binary())]
        suspects = [(i, k) for i, k in enumerate(documents["key"].to_pylist()) if k in starts]
        covered = dict(zip((i for i, _ in suspects), covered_words([(words[i], starts[k]) for i, k in suspects]), strict=True))
        changed, removed, sums = [], [], []
        for i, w in enumerate(words):
            gone = covered.get(i)
            removed.append(0 if gone is None else int(gone.sum()))
            kept = b" ".join(compress(w, (~gone).tolist()) if removed[-1] else w)
            changed.append(kept if removed[-1] else None)
            sums.append(sha256(kept).hexdigest())
        text = pc.coalesce(pa.chunked_array([pa.array(changed, pa.binary()).cast(pa.string())]), documents["text"])
        counts = [pa.array([len(w) for w in words], pa.int64()), pa.array(removed, pa.int64()), pa.array(sums, pa.string())]
        return pa.table([documents["doc_id"], documents["row"], text, *counts], ["doc_id", "row", "text", "n_words", "n_removed", "kept_sha256"])

    kinds = ", ".join(f"{c} {numbered.schema[c].dataType.simpleString()}" for c in ("doc_id", "row"))
    together = numbered.groupBy(portion.alias("portion")).cogroup(found.groupBy(portion.alias("portion")))
    return together.applyInArrow(cut, f"{kinds}, text string, n_words long, n_removed long, kept_sha256 string")
