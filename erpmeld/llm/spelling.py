"""Spelling variants: words one edit apart, the rarer pointing to the more frequent one.

All words stand in a trie kept as a table of edges.  Every word walks down the trie
as a row (word, node, letters to come), all rows one level at a time by a join with
the edges.  A walk takes one edge that differs from the word, and then has to match
letter by letter; where it ends on a word, this is a neighbour.  One edit leaves one
half of a word as it is, so a walk starts in the middle, once from the front and
once from the back, and never fans out over the crowded top of the trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpmeld.llm.storage import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Longer words are rare and would need a join for every letter; they are compared by hashes.
LONGEST = 40


def words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters, A to Z in lower case; repeats stay."""
    runs = F.regexp_extract_all(F.col(text_column), F.lit(LETTERS), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(F.col(id_column).alias("doc_id"), F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", upper, upper.lower()).alias("word")
    )


def _ending(letters: Column) -> Column:
    """One of 64 bits that stands for the letters still to come."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(letters), F.lit(64)).cast("int"))


def _edges(paths: DataFrame) -> DataFrame:
    """The lower half of the trie: ``way``, ``node`` (the letters that lead to it), ``letter`` and ``endings`` below."""
    places = F.sequence(F.greatest(F.floor((F.length("path") - 1) / 2), F.lit(0)), F.length("path") - 1)
    steps = paths.select("way", "path", F.explode(places.cast("array<int>")).alias("at"))
    return (
        steps.groupBy("way", F.expr("left(path, at)").alias("node"), F.expr("substring(path, at + 1, 1)").alias("letter"))
        .agg(F.bit_or(_ending(F.expr("substring(path, at + 2)"))).alias("endings"))
    )


def _edited(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Walks that have just taken an edge unlike their word: ``way``, ``path``, ``node``, ``rest``.

    An edge replaces the next letter by a later one of the alphabet or comes in
    front of it; the other edits are these, seen from the neighbour.
    """
    places = F.sequence(F.floor(F.length("path") / 2), F.length("path"))
    edits = F.array(F.lit("replace"), F.lit("insert"))
    walks = paths.select("way", "path", F.explode(places.cast("array<int>")).alias("at")).select("*", F.explode(edits).alias("edit"))
    walks = walks.where("edit = 'insert' OR at < length(path)").selectExpr(
        "way", "path", "edit", "left(path, at) AS node", "substring(path, at + 1, 1) AS next",
        "substring(path, IF(edit = 'insert', at + 1, at + 2)) AS rest",
    )
    walks = walks.withColumn("ending", _ending(F.col("rest")))
    taken = walks.join(edges, ["way", "node"]).where(
        "endings & ending != 0 AND IF(edit = 'insert', letter != next, letter > next)"
    )
    return taken.select("way", "path", F.concat("node", "letter").alias("node"), "rest")


def _walked(paths: DataFrame) -> DataFrame:
    """Pairs of ``path`` and ``node`` one edit apart, each found from one side or both."""
    edges = stored(_edges(paths), "trie-edges")
    walks, ended = stored(_edited(paths, edges), "walks"), []
    while not walks.isEmpty():
        ended.append(walks.where("rest = ''"))
        going = walks.where("rest != ''").withColumns({"letter": F.expr("left(rest, 1)"), "rest": F.expr("substring(rest, 2)")})
        matched = going.join(edges, ["way", "node", "letter"]).where(F.col("endings").bitwiseAND(_ending(F.col("rest"))) != 0)
        walks = stored(matched.select("way", "path", F.concat("node", "letter").alias("node"), "rest"), "walks")
    found = walks
    for part in ended:
        found = found.union(part)
    return found.join(paths.select("way", F.col("path").alias("node")), ["way", "node"])


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _without_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every letter of a word, hashes of the word with a gap there and of the word without it.

    Rows are ``id``, ``size``, ``place`` and ``key``.  ``place`` is that of a gap, -1
    for a word without one of its letters and -2 for a whole word.
    """
    for batch in batches:
        for row in batch.to_pylist():
            codes = np.frombuffer(row["word"].encode("utf-32-le"), "<u4").astype(np.uint64)
            n = len(codes)
            powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, _BASE)])
            terms = codes * powers
            sums = np.add.accumulate(terms)
            shorter = np.unique(sums - terms + (sums[-1] - sums) * _INVERSE)
            keys = np.r_[sums[-1] - terms, shorter, sums[-1]].view(np.int64)
            places = np.r_[np.arange(n), np.full(len(shorter), -1), -2]
            sizes = np.r_[np.full(n, n), np.full(len(shorter), n - 1), n]
            ids = np.full(len(keys), row["id"])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, sizes, places, keys)], ["id", "size", "place", "key"])


def _long_pairs(vocabulary: DataFrame) -> DataFrame:
    """Pairs of ``word`` and ``other`` one edit apart, by equal hashes around the edit, then compared."""
    named = vocabulary.select("word", F.xxhash64("word").alias("id"))
    keys = stored(named.mapInArrow(_without_each, "id long, size long, place long, key long"), "long-words")
    whole = keys.where("place = -2").select("size", F.lit(-1).cast("long").alias("place"), "key", F.col("id").alias("other"))
    gaps = keys.where("place >= 0").select("size", "place", "key", F.col("id").alias("other"))
    met = keys.join(whole.union(gaps), ["size", "place", "key"]).where("id != other").select("id", "other").distinct()
    pairs = met.join(named, "id").join(named.select(F.col("id").alias("other"), F.col("word").alias("near")), "other")
    return pairs.select("word", F.col("near").alias("other")).where(F.levenshtein("word", "other", 1) == 1)


def neighbours(vocabulary: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``word`` and ``other`` for all words one inserted, deleted or replaced code point apart, both ways.

    ``vocabulary`` has distinct words in ``word``; empty and null ones have no neighbours.
    """
    vocabulary = vocabulary.select("word").where("word != ''")
    short = vocabulary.where(F.length("word") <= longest)
    paths = short.select(F.lit(0).alias("way"), F.col("word").alias("path")).union(short.select(F.lit(1), F.reverse("word")))
    back = F.col("way") == 1
    found = _walked(stored(paths, "paths")).select(
        F.when(back, F.reverse("path")).otherwise(F.col("path")).alias("word"),
        F.when(back, F.reverse("node")).otherwise(F.col("node")).alias("other"),
    )
    found = found.union(_long_pairs(vocabulary.where(F.length("word") >= longest)))
    return found.union(found.select("other", "word")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to that one's form until the last: ``word``, ``root``.

    Every pass doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if roots.where("next IS NOT NULL").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_variants(
    found: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2, longest: int = LONGEST
) -> DataFrame:
    """Every frequent word of ``found`` with the more frequent spelling it seems to stand for.

    ``found`` has one row for each occurrence of a ``word``.  Words of at least
    ``least_length`` code points and ``least_count`` occurrences count.  ``form`` is
    the most frequent word one edit away, the first in code-point order among equals,
    if it has at least ``ratio`` times the word's occurrences; ``root`` is where forms
    lead in the end, the word itself if it has none.  ``n``, ``n_near`` and ``form_n``
    count occurrences, neighbours and the form's occurrences.  Null words count for
    nothing, and an empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("forms need at least twice the occurrences, or they could lead in a circle")
    counted = found.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.where(F.col("n") >= least_count), "vocabulary")
    others = counted.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = neighbours(counted, longest).join(others, "other").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = counted.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    frequent = F.col("form_n") >= ratio * F.col("n")
    formed = stored(
        joined.select(
            "word", F.when(frequent, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
