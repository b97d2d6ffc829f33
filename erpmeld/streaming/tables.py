"""Partitioned Parquet tables used as streaming state."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from erpmeld.columns import EXTRACT_SCHEMAS


def stream_source(root: str, table: str) -> str:
    """File-source path of an extract table: its file, or its folder of arriving files."""
    return f"{root.rstrip('/')}/{table}.parquet*"


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream an extract table's files with the declared schema."""
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def bucket_of(n_buckets: int, *cols: str) -> Column:
    """Stable hash bucket of the given key columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(n_buckets)).cast("int")


def with_fields(schema: StructType, **extra: str) -> StructType:
    """A copy of ``schema`` with extra ``int`` or ``bigint`` partition columns."""
    kinds = {"int": IntegerType(), "bigint": LongType()}
    return StructType(list(schema.fields) + [StructField(n, kinds[k]) for n, k in extra.items()])


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_cols: Sequence[str]) -> None:
    """Create an empty partitioned table if none exists (appending nothing never deletes)."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_cols).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str], files_per_partition: int = 1
) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched.

    Rows are clustered by partition first, so each partition gets few files
    instead of a small one per task.  Adaptive execution divides partitions
    that are too large for one task; ``files_per_partition`` divides all of them.
    """
    spread = list(partition_cols)
    if files_per_partition > 1:
        df = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(files_per_partition)))
        spread.append("__part")
    (
        df.hint("rebalance", *spread)
        .drop("__part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows to a folder of its own.

    Nothing written by other batches is touched, so a stop at any moment loses
    nothing: the stream replays the batch, which replaces only its own folder.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


VERSIONS = "upto bigint, folder string"


def ensure_batches(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table of micro-batches, and the list of its compacted versions."""
    ensure_table(spark, path, schema, ["batch_id"])
    spark.createDataFrame([], VERSIONS).write.mode("append").parquet(f"{path}_versions")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest compacted version and the batches after it, or all batches if there is none."""
    batches = read_table(spark, path, schema)
    newest = spark.read.schema(VERSIONS).parquet(f"{path}_versions").agg(F.max(F.struct("upto", "folder")).alias("v")).first().v
    if newest is None:
        return batches
    compacted = read_table(spark, f"{path}_compacted/{newest.folder}", schema)
    return compacted.unionByName(batches.where(F.col("batch_id") > newest.upto))


def compact_batches(spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]) -> int | None:
    """Write one version of all batches but the last, so that readers open few files.

    ``merge`` reduces their rows to those that still matter.  The version counts only
    once it is complete and listed, and batches stay where they are: readers see
    the same rows before, during and after, and a stop midway changes nothing.  The
    last batch is left out, as the stream may replay it.  Returns the last batch
    covered, or null if there is nothing to do.
    """
    rows = read_batches(spark, path, schema)
    last = rows.agg(F.max("batch_id")).first()[0]
    old = rows.where(F.col("batch_id") < last) if last is not None else rows.limit(0)
    upto = old.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    folder = uuid.uuid4().hex
    merge(old).write.parquet(f"{path}_compacted/{folder}")
    spark.createDataFrame([(upto, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}_versions")
    return upto


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
