"""Keep the process order product current while AFKO, AFPO, AUFK and MARA rows stream in.

The four extract streams are merged into one stream of envelopes (a table
name plus one typed struct per table), so one ``foreachBatch`` handler sees
all tables of a micro-batch and updates the product in order.  For each
batch the handler:

1. appends the batch's envelopes to one raw table, partitioned by table,
   batch id and a hash bucket of (system, order); rewriting the partitions
   of one batch id is idempotent, so a replayed batch leaves the same rows;
2. finds the orders the batch touches: orders of its header, item and
   master rows, plus orders with items that use a material whose master row
   arrived in the batch (found in a material -> order index partitioned by
   a hash bucket of the material, so only the touched materials' buckets
   are read);
3. rebuilds the product rows of exactly those orders from all their raw
   rows and the material master with the batch product plan and writes them
   to a folder of this batch.

No step replaces what another batch wrote, so a stop during a write loses
nothing.  An order's current product rows are those of the last batch that
rebuilt it.

Late rows therefore change the result like any other, nothing is dropped,
and after all rows have arrived the product equals the batch build over the
same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from erpmeld.columns import EXTRACT_SCHEMAS, PROCESS_ORDER_SCHEMA, SYSTEM, names, schema
from erpmeld.functions.dates import DEFAULT_AS_OF
from erpmeld.plans.orders import build_process_order
from erpmeld.session import checkpoint_root
from erpmeld.streaming.tables import (
    bucket_of,
    compact_batches,
    ensure_batches,
    ensure_table,
    overwrite_partitions,
    read_batches,
    read_stream,
    read_table,
    with_fields,
    write_batch,
)

ORDER_STREAM_TABLES = ("afko", "afpo", "aufk", "mara")
ORDER_KEYED = ("afko", "afpo", "aufk")
RAW_PARTITIONS = ["table_name", "batch_id", "bucket"]
INDEX_PARTITIONS = ["material_bucket", "batch_id"]
MATERIAL_INDEX_SCHEMA = schema("SOURCE_SYSTEM_ERP string, MATNR string, AUFNR string, bucket int")

# One envelope per extract row: the table it came from and its values in the
# struct of that table; the other structs are null.
ENVELOPE_SCHEMA = StructType(
    [StructField("table_name", StringType())]
    + [StructField(t, EXTRACT_SCHEMAS[t]) for t in ORDER_STREAM_TABLES]
)


class OrderProductMaintainer:
    """Maintains ``<state_root>/product`` from streams of order extracts."""

    def __init__(
        self,
        spark: SparkSession,
        state_root: str,
        n_buckets: int = 16,
        as_of: dt.date | str | None = DEFAULT_AS_OF,
        corrected_labels: bool = False,
        files_per_bucket: int = 1,
    ) -> None:
        """``n_buckets`` is fixed for the life of a state folder.  A micro-batch
        reads back the buckets of the orders it touches, so raise it with the
        extracts' size (for example to keep a bucket near 1 GB).  Adaptive execution
        divides a large bucket's rows of one batch between tasks; without it, raise
        ``files_per_bucket`` for large batches or if one material has a large share
        of the items."""
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.n_buckets = n_buckets
        self.as_of = as_of
        self.corrected_labels = corrected_labels
        self.files_per_bucket = files_per_bucket
        self.raw_schema = with_fields(ENVELOPE_SCHEMA, batch_id="bigint", bucket="int")
        self.product_schema = with_fields(PROCESS_ORDER_SCHEMA, batch_id="bigint")
        self.index_schema = with_fields(MATERIAL_INDEX_SCHEMA, material_bucket="int", batch_id="bigint")
        ensure_table(spark, self.raw_path, self.raw_schema, RAW_PARTITIONS)
        ensure_table(spark, self.index_path, self.index_schema, INDEX_PARTITIONS)
        ensure_batches(spark, self.product_path, self.product_schema)
        checkpoint_root(spark)

    @property
    def product_path(self) -> str:
        return f"{self.root}/product"

    @property
    def raw_path(self) -> str:
        return f"{self.root}/raw"

    @property
    def index_path(self) -> str:
        """Which orders use which material: item keys partitioned by a bucket of the material."""
        return f"{self.root}/material_index"

    def envelopes(self, sources: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
        """One stream of (table_name, afko, afpo, aufk, mara) envelopes."""
        frames = []
        for table in ORDER_STREAM_TABLES:
            stream = read_stream(self.spark, sources[table], table, max_files_per_trigger)
            cols = [F.lit(table).alias("table_name")]
            for other in ORDER_STREAM_TABLES:
                if other == table:
                    cols.append(F.struct(*stream.columns).alias(other))
                else:
                    cols.append(F.lit(None).cast(EXTRACT_SCHEMAS[other]).alias(other))
            frames.append(stream.select(*cols))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def start(
        self,
        sources: dict[str, str],
        available_now: bool = True,
        processing_time: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        """Start maintaining the product; ``sources`` maps table name to file-source path."""
        writer = (
            self.envelopes(sources, max_files_per_trigger)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def _order_bucket(self):
        """Bucket of an envelope's (system, order), or (system, material) for material rows."""
        system = F.coalesce(*[F.col(f"{t}.{SYSTEM}") for t in ORDER_STREAM_TABLES])
        key = F.coalesce(*[F.col(f"{t}.AUFNR") for t in ORDER_KEYED], F.col("mara.MATNR"))
        return F.pmod(F.xxhash64(system, key), F.lit(self.n_buckets)).cast("int")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "bucket": self._order_bucket()})
        # The stream's own copy of the session.  Rows reach the writers clustered by partition,
        # so few files are open at a time and no task has to sort its rows first.
        spark = batch.sparkSession
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", 4)
        overwrite_partitions(keyed, self.raw_path, RAW_PARTITIONS, self.files_per_bucket)
        # From here on the batch is read from the raw table, where each step opens only the
        # columns it needs; whole rows kept in memory would leave less of it to joins and sorts.
        raw = read_table(spark, self.raw_path, self.raw_schema)
        arrived = raw.where(F.col("batch_id") == batch_id)
        items = arrived.where(F.col("table_name") == "afpo").select(
            F.col("afpo.SOURCE_SYSTEM_ERP").alias(SYSTEM), "afpo.MATNR", "afpo.AUFNR", "bucket"
        )
        # Repeats stay: readers only ask which orders use a material.
        overwrite_partitions(
            items.where(F.col("MATNR").isNotNull()).withColumns(
                {"material_bucket": bucket_of(self.n_buckets, SYSTEM, "MATNR"), "batch_id": F.lit(batch_id).cast("bigint")}
            ),
            self.index_path,
            INDEX_PARTITIONS,
            self.files_per_bucket,
        )
        orders = [
            arrived.where(F.col("table_name") == t).select(F.col(f"{t}.{SYSTEM}").alias(SYSTEM), f"{t}.AUFNR", "bucket")
            for t in ORDER_KEYED
        ]
        materials = (
            arrived.where(F.col("table_name") == "mara")
            .select("mara.SOURCE_SYSTEM_ERP", "mara.MATNR")
            .distinct()
            .withColumn("material_bucket", bucket_of(self.n_buckets, SYSTEM, "MATNR"))
        )
        # At most n_buckets small integers reach the driver.
        material_buckets = [r.material_bucket for r in materials.select("material_bucket").distinct().collect()]
        if material_buckets:
            # The batch's own items are among its orders already.
            index = read_table(spark, self.index_path, self.index_schema).where(
                F.col("material_bucket").isin(material_buckets) & (F.col("batch_id") < batch_id)
            )
            users = index.join(materials, [SYSTEM, "MATNR", "material_bucket"], "left_semi")
            orders.append(users.select(SYSTEM, "AUFNR", "bucket"))
        affected = orders[0]
        for o in orders[1:]:
            affected = affected.union(o)
        affected = affected.distinct().checkpoint(eager=True)
        # At most n_buckets small integers reach the driver.
        buckets = sorted(r.bucket for r in affected.select("bucket").distinct().collect())
        if buckets:
            self._rebuild(raw, affected, buckets, batch_id)

    def _rebuild(self, raw: DataFrame, affected: DataFrame, buckets: list[int], batch_id: int) -> None:
        """Recompute the product rows of the affected orders and write them as this batch's."""
        keys = affected.select(SYSTEM, "AUFNR")
        tables = {t: _rows_of_orders(raw.where(F.col("bucket").isin(buckets)), t, keys, batch_id) for t in ORDER_KEYED}
        # Materials are few beside items; finding those in use would shuffle the items once more.
        tables["mara"] = raw.where(F.col("table_name") == "mara").select("mara.*")
        rebuilt = build_process_order(tables, as_of=self.as_of, corrected_labels=self.corrected_labels)
        write_batch(rebuilt, self.product_path, batch_id)

    def product(self) -> DataFrame:
        """The maintained product, with the product's declared columns."""
        return _latest_build(read_batches(self.spark, self.product_path, self.product_schema)).select(*names(PROCESS_ORDER_SCHEMA))

    def compact(self) -> None:
        """Merge the product's batches so far into one version; may run at any time beside the stream."""
        compact_batches(self.spark, self.product_path, self.product_schema, _latest_build)


def _rows_of_orders(raw: DataFrame, table: str, keys: DataFrame, batch_id: int) -> DataFrame:
    """All raw rows of a table whose order is among ``keys``; rows without a system or order never are.

    The batch's own rows all are, so only those of other batches are compared with ``keys``.
    """
    rows = raw.where((F.col("table_name") == table) & F.col(f"{table}.{SYSTEM}").isNotNull() & F.col(f"{table}.AUFNR").isNotNull())
    other = rows.where(F.col("batch_id") != batch_id).select(f"{table}.*")
    return rows.where(F.col("batch_id") == batch_id).select(f"{table}.*").unionByName(other.join(keys, [SYSTEM, "AUFNR"], "left_semi"))


def _latest_build(rows: DataFrame) -> DataFrame:
    """The rows of each order from the last batch that rebuilt it.

    The newest batch's rows are all current; only those of earlier batches are compared with later ones.
    """
    newest = rows.agg(F.max("batch_id")).first()[0]
    earlier = rows.where(F.col("batch_id") < newest)
    if newest is None or earlier.isEmpty():
        return rows
    last = rows.groupBy(SYSTEM, "AUFNR").agg(F.max("batch_id").alias("batch_id"))
    current = earlier.join(last, [SYSTEM, "AUFNR", "batch_id"], "left_semi")
    return current.unionByName(rows.where(F.col("batch_id") == newest))
