"""Quality rules: text statistics, fixed limits, and robust multivariate outliers.

Statistics that are each in range can still be odd together.  Per language and
source, the minimum covariance determinant finds the centre and covariance of
the innermost ``CORE`` of the documents, which junk cannot shift.  Documents far
from it by Mahalanobis distance are rejected.

The estimate is refined by concentration steps.  Each is one aggregate: the
documents' distances are binned, moments are summed per bin, and the bins
closest to the centre that hold the core give the next estimate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpmeld.llm.storage import stored

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: The share of a group's documents that the estimate rests on.
CORE = 0.75
#: The covariance of that innermost share of normal data in five dimensions, times this, is that of all.
INFLATION = 1.41
#: Spread of each transformed statistic among ordinary texts, and how many documents this prior counts as.
#: It keeps small groups and statistics that are mostly zero from calling every deviation odd.
SPREAD, PRIOR = (2.0, 0.3, 1.0, 0.5, 0.5), 30
#: Squared distance that one in a million normal documents exceeds, for five statistics.
CUTOFF = 35.9


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text; null has none of anything.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words inside windows of five that occur twice or more.
    """
    if not text:
        return (0,) * len(COUNTS)
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    repeated = 0
    if len(words) > 5:
        codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        windows = codes[4:].copy()
        for k in range(4):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(windows)]
            windows ^= windows >> np.uint64(29)
        order = np.argsort(windows)
        same = np.flatnonzero(windows[order][1:] == windows[order][:-1])
        if len(same):
            edges = np.zeros(len(words) + 1, np.int64)
            starts = np.unique(np.concatenate([order[same], order[same + 1]]))
            edges[starts] += 1
            edges[starts + 5] -= 1
            repeated = int((np.cumsum(edges) > 0).sum())
    chars = len(text) - sum(map(text.count, SPACE))
    return len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def text_statistics(docs: DataFrame, id_column: str, text_column: str, group_columns: tuple[str, ...]) -> DataFrame:
    """``doc_id``, the groups as ``g0, g1, ...``, and the ``COUNTS`` of every document."""
    groups = [f"g{k}" for k in range(len(group_columns))]
    chosen = docs.select(
        F.col(id_column).alias("doc_id"), *(F.col(c).alias(g) for c, g in zip(group_columns, groups, strict=True)), F.col(text_column).alias("text")
    )

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, counts.T)], ["doc_id", *groups, *COUNTS])

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1]]
    return chosen.mapInArrow(tasks, ", ".join([*kept, *(f"{c} long" for c in COUNTS)]))


def transformed() -> list[Column]:
    """Length, word length, symbols, repeated lines and repeated words on scales where ordinary texts look normal."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words"),
        F.log1p(F.col("word_chars") / words),
        F.log1p(100 * F.col("n_symbols") / words),
        F.log1p(100 * F.col("n_dup_lines") / words),
        F.log1p(10 * F.col("n_repeat_words") / words),
    ]


def _refit(groups: list[str]):
    d = len(SPREAD)

    def refit(table: pa.Table) -> pa.Table:
        """One row per bin of distances; returns centre and inverse covariance of the core."""
        table = table.sort_by("bin")
        n = table["n"].to_numpy()
        core = int(np.searchsorted(np.cumsum(n), CORE * n.sum())) + 1
        total = n[:core].sum()
        mean = np.array([table[f"s{i}"].to_numpy()[:core].sum() for i in range(d)]) / total
        square = np.array([[table[f"q{min(i, j)}{max(i, j)}"].to_numpy()[:core].sum() for j in range(d)] for i in range(d)]) / total
        cov = (square - np.outer(mean, mean)) * INFLATION
        cov = (total * cov + PRIOR * np.diag(np.square(SPREAD))) / (total + PRIOR)
        inverse = np.linalg.inv(cov)
        columns = {g: table[g].slice(0, 1) for g in groups}
        columns |= {f"m{i}": [float(mean[i])] for i in range(d)}
        return pa.table(columns | {f"w{i}{j}": [float(inverse[i, j]) * (1 if i == j else 2)] for i in range(d) for j in range(i, d)})

    return refit


def robust_distances(rows: DataFrame, fitted: Column, groups: list[str], steps: int = 4) -> DataFrame:
    """Adds the squared Mahalanobis ``distance`` of ``x0, x1, ...`` from the core of each group.

    The estimate uses the rows where ``fitted`` holds; a group without any gets
    a null distance.  It starts from the medians.
    """
    d = len(SPREAD)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    names = [f"m{i}" for i in range(d)] + [f"w{i}{j}" for i, j in pairs]
    kinds = ", ".join([*(f"{g} {rows.schema[g].dataType.simpleString()}" for g in groups), *(f"{n} double" for n in names)])
    core = rows.where(fitted)
    start = [F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(d)]
    start += [F.lit(1 / SPREAD[i] ** 2 if i == j else 0.0).alias(f"w{i}{j}") for i, j in pairs]
    model = stored(core.groupBy(*groups).agg(*start), "outlier-model")

    def measured(frame: DataFrame) -> DataFrame:
        known = model.withColumnsRenamed({g: f"of_{g}" for g in groups})
        same = F.expr(" and ".join(f"{g} <=> of_{g}" for g in groups))
        terms = [F.col(f"w{i}{j}") * (F.col(f"x{i}") - F.col(f"m{i}")) * (F.col(f"x{j}") - F.col(f"m{j}")) for i, j in pairs]
        return frame.join(known, same, "left").withColumn("distance", sum(terms[1:], terms[0])).select(*frame.columns, "distance")

    for _ in range(steps):
        binned = measured(core).withColumn("bin", F.floor(8 * F.log2(F.greatest("distance", F.lit(1e-3)))))
        sums = [F.count("*").alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in range(d))]
        sums += [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"q{i}{j}") for i, j in pairs]
        model = stored(binned.groupBy(*groups, "bin").agg(*sums).groupBy(*groups).applyInArrow(_refit(groups), kinds), "outlier-model")
    return measured(rows)


def judge_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: tuple[str, ...] = ("lang", "source"),
    cutoff: float = CUTOFF,
) -> DataFrame:
    """``doc_id``, its text counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words and those with over 20 %
    of words in repeated passages; they are rejected and do not take part in the
    estimate.  The others are kept unless their distance exceeds ``cutoff``.  A
    null text has no words; null languages and sources are groups of their own.
    """
    groups = [f"g{k}" for k in range(len(group_columns))]
    rows = text_statistics(docs, id_column, text_column, group_columns)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = stored(rows.withColumn("base_failed", failed).withColumns({f"x{k}": x for k, x in enumerate(transformed())}), "text-statistics")
    found = robust_distances(rows, ~F.col("base_failed"), groups)
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)
    return found.select("doc_id", *COUNTS, "base_failed", "distance", kept.alias("kept"))
