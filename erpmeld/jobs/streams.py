"""Streaming jobs: each runs its stream over the extract files until all have
arrived (``availableNow``) and returns the maintained table.

State and stream progress go to ``state_root``; by default a new folder under
the session's shared checkpoint location.  Pointing a rerun at the same
``state_root`` resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erpmeld.jobs.orders import PROCESS_ORDER_SQL
from erpmeld.jobs.sqltext import nulls_last, text_date
from erpmeld.session import work_dir
from erpmeld.streaming.change_counts import ChangeDayCounter
from erpmeld.streaming.item_upsert import ITEM_TIES, ItemUpsert
from erpmeld.streaming.order_product import ORDER_STREAM_TABLES, OrderProductMaintainer
from erpmeld.streaming.tables import stream_source


def order_items_upsert(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Current state of order items, merged from the AFPO stream (latest extraction wins)."""
    upsert = ItemUpsert(spark, state_root or work_dir(spark, "item-upsert"))
    upsert.start(stream_source(root, "afpo")).awaitTermination()
    return upsert.current()


def process_order_incremental(
    spark: SparkSession,
    root: str,
    state_root: str | None = None,
    n_buckets: int = 16,
    files_per_bucket: int = 1,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The process order product maintained from streams of the four order extracts.

    Size the state with ``n_buckets``, the tasks that write a bucket with
    ``files_per_bucket`` and the batches with ``max_files_per_trigger``.
    """
    maintainer = OrderProductMaintainer(
        spark, state_root or work_dir(spark, "order-product"), n_buckets, files_per_bucket=files_per_bucket
    )
    sources = {t: stream_source(root, t) for t in ORDER_STREAM_TABLES}
    maintainer.start(sources, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return maintainer.product()


def change_stream_daily_counts(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Daily change-item counts maintained from the CDPOS stream."""
    counter = ChangeDayCounter(spark, state_root or work_dir(spark, "change-days"))
    counter.start(stream_source(root, "cdpos")).awaitTermination()
    return counter.counts()


ORDER_ITEMS_UPSERT_SQL = f"""
SELECT SOURCE_SYSTEM_ERP, AUFNR, POSNR, DWERK, MATNR, MEINS, KDAUF, KDPOS,
       {text_date('LTRMI')} AS LTRMI, PSMNG, WEMNG,
       CAST(timezone('UTC', extracted_at) AS TIMESTAMP) AS extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY SOURCE_SYSTEM_ERP, AUFNR, POSNR
                                   ORDER BY extracted_at DESC NULLS LAST, {nulls_last(ITEM_TIES)}) AS rn
      FROM afpo)
WHERE rn = 1
"""

PROCESS_ORDER_INCREMENTAL_SQL = PROCESS_ORDER_SQL

CHANGE_STREAM_DAILY_COUNTS_SQL = """
SELECT SOURCE_SYSTEM_ERP, CAST(timezone('UTC', changed_at) AS DATE) AS day, count(*) AS n_items,
       count(DISTINCT CHANGENR) AS n_docs,
       count(*) FILTER (WHERE epoch_us(extracted_at) - epoch_us(changed_at) > 30 * 86400000000) AS n_late
FROM (SELECT DISTINCT * FROM cdpos) GROUP BY 1, 2
"""
