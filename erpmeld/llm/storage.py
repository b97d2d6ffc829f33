"""Intermediate tables kept in the shared checkpoint folder of a session."""

from __future__ import annotations

from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from erpmeld.session import work_dir

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders written by :func:`stored` in each open block of :func:`temporary_tables`, the innermost last.
_FOLDERS: ContextVar[tuple[list[str], ...]] = ContextVar("folders", default=())


@contextmanager
def temporary_tables(spark: SparkSession):
    """Remove the tables stored inside when the block ends, except those stored with ``keep``."""
    folders: list[str] = []
    token = _FOLDERS.set((*_FOLDERS.get(), folders))
    try:
        yield
    finally:
        _FOLDERS.reset(token)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession):
    """Let jobs started inside remove their shuffle files as soon as they end."""
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to a new folder all executors share and read it back.

    The copy cuts lineage: it survives lost executors, and whatever reads it
    several times does not repeat the work behind it.  In a block of
    :func:`temporary_tables` it lasts as long as the block, with ``keep`` as long as
    the block around that one.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    blocks = _FOLDERS.get()[: -1 if keep else None]
    if blocks:
        blocks[-1].append(path)
    with short_lived_shuffles(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
