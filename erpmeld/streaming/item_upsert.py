"""A current-state table of order items, merged from a stream of AFPO rows.

The state holds one row per (system, order, item): the row with the latest
``extracted_at``; among equal times the smallest (DWERK, MATNR, MEINS, KDAUF,
KDPOS, LTRMI as text, PSMNG, WEMNG, MANDT), nulls last.  That rule is a
maximum, so merging is commutative and idempotent: rows may arrive in any
order and any batches, and merging a row again changes nothing.

Each micro-batch writes its own latest rows to a folder of its own and replaces
nothing, so a stop during a write loses no state and any number of tasks can
write.  The current state is the latest row over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from erpmeld.columns import EXTRACT_SCHEMAS, SYSTEM, names, schema
from erpmeld.functions.dates import parse_text_date
from erpmeld.operators.dedup import ascending_nulls_last, first_per_key
from erpmeld.streaming.tables import (
    compact_batches,
    ensure_batches,
    read_batches,
    read_stream,
    with_fields,
    write_batch,
)

ITEM_KEY = [SYSTEM, "AUFNR", "POSNR"]
ITEM_TIES = ["DWERK", "MATNR", "MEINS", "KDAUF", "KDPOS", "LTRMI", "PSMNG", "WEMNG", "MANDT"]

CURRENT_ITEMS_SCHEMA = schema(
    "SOURCE_SYSTEM_ERP string, AUFNR string, POSNR string, DWERK string, MATNR string, "
    "MEINS string, KDAUF string, KDPOS string, LTRMI date, PSMNG double, WEMNG double, "
    "extracted_at timestamp"
)


def latest_items(rows: DataFrame) -> DataFrame:
    """One row per item key: the latest extraction, ties broken as described above."""
    order = [F.col("extracted_at").desc_nulls_last()] + ascending_nulls_last(ITEM_TIES)
    return first_per_key(rows, ITEM_KEY, order)


class ItemUpsert:
    """Maintains ``<state_root>/items`` from a stream of AFPO rows."""

    def __init__(self, spark: SparkSession, state_root: str) -> None:
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.state_schema = with_fields(EXTRACT_SCHEMAS["afpo"], batch_id="bigint")
        ensure_batches(spark, self.state_path, self.state_schema)

    @property
    def state_path(self) -> str:
        return f"{self.root}/items"

    def start(
        self, source: str, available_now: bool = True, max_files_per_trigger: int | None = None
    ) -> StreamingQuery:
        writer = (
            read_stream(self.spark, source, "afpo", max_files_per_trigger)
            .writeStream.foreachBatch(self.merge)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add one batch of AFPO rows to the state (idempotent)."""
        write_batch(latest_items(batch), self.state_path, batch_id)

    def compact(self) -> None:
        """Merge the batches so far into one version; may run at any time beside the stream."""
        compact_batches(self.spark, self.state_path, self.state_schema, latest_items)

    def current(self) -> DataFrame:
        """The merged items with LTRMI parsed to a date."""
        state = latest_items(read_batches(self.spark, self.state_path, self.state_schema))
        return state.withColumn("LTRMI", parse_text_date("LTRMI")).select(*names(CURRENT_ITEMS_SCHEMA))
