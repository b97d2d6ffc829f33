"""Keyed deduplication with repeatable survivors.

``first_per_key`` keeps one row per key under a total order given by the
caller, so the survivor never depends on input order or partitioning.  It is
``row_number() = 1`` over a window; Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so each task forwards at most one
row per key and a key holding a large share of the rows is reduced map-side
instead of arriving whole at one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__survivor_rank"


def ascending_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` value (null keys form their own group):
    the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows per key under ``order``, numbered 1..n in ``rank_col``.

    Like ``first_per_key`` this is planned with a partial per-task limit, so
    at most ``n`` rows per key and task cross the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def duplicate_groups(df: DataFrame, keys: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Key values held by more than one row, with their row count.

    Null key values group together.  The count is a partial aggregation, so
    hot keys are pre-counted per task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )
