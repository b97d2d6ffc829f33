"""Daily counts of change document items from a stream of CDPOS extracts.

Each micro-batch writes its distinct change rows to a folder of its own and
replaces nothing, so a stop during a write loses no state and any number of
tasks can write.  The counts are taken over the distinct rows of all batches:
an exact repeat counts once however late it arrives, and no late row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from erpmeld.columns import EXTRACT_SCHEMAS, SYSTEM
from erpmeld.functions.dates import MICROS_PER_DAY, utc_date
from erpmeld.streaming.tables import (
    compact_batches,
    ensure_batches,
    read_batches,
    read_stream,
    with_fields,
    write_batch,
)

LATE_AFTER_DAYS = 30


def daily_change_counts(distinct_rows: DataFrame) -> DataFrame:
    """Per system and UTC day of the change: rows, distinct change numbers, rows extracted > 30 days after the change."""
    late = (F.unix_micros("extracted_at") - F.unix_micros("changed_at")) > LATE_AFTER_DAYS * MICROS_PER_DAY
    return distinct_rows.groupBy(SYSTEM, utc_date("changed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("CHANGENR").alias("n_docs"),
        F.count_if(late).alias("n_late"),
    )


class ChangeDayCounter:
    """Maintains ``<state_root>/rows`` from a CDPOS stream."""

    def __init__(self, spark: SparkSession, state_root: str) -> None:
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.rows_schema = with_fields(EXTRACT_SCHEMAS["cdpos"], batch_id="bigint")
        ensure_batches(spark, self.rows_path, self.rows_schema)

    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    def start(
        self, source: str, available_now: bool = True, max_files_per_trigger: int | None = None
    ) -> StreamingQuery:
        writer = (
            read_stream(self.spark, source, "cdpos", max_files_per_trigger)
            .writeStream.foreachBatch(self.merge)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add one batch of change rows to the state (idempotent)."""
        write_batch(batch.distinct(), self.rows_path, batch_id)

    def compact(self) -> None:
        """Merge the batches so far into one version without repeats; may run at any time beside the stream."""

        def merge(rows: DataFrame) -> DataFrame:
            columns = [c for c in rows.columns if c != "batch_id"]
            return rows.groupBy(*columns).agg(F.max("batch_id").alias("batch_id"))

        compact_batches(self.spark, self.rows_path, self.rows_schema, merge)

    def counts(self) -> DataFrame:
        """Daily counts per system over all distinct rows."""
        return daily_change_counts(read_batches(self.spark, self.rows_path, self.rows_schema).drop("batch_id").distinct())
