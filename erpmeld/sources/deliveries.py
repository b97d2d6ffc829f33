"""CSV deliveries: files of one table whose columns may differ.

ERP exports change over the years.  A later file has columns that an earlier one
lacks, or has them in another order.  Files are therefore bound by their headers:
those with equal headers are read together, and the groups are joined by column
name.  Every value that does not fit its column's type is kept beside the typed row
instead of vanishing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, StructType

from erpmeld.functions.dates import is_bad_text_date, parse_text_date

#: Values of a row that do not fit their column's type.
REJECTED = "rejected"
REJECTED_TYPE = "array<struct<column_name: string, raw_value: string>>"

# Marks a null field when reading CSV; it never occurs in text, so an
# unquoted empty field reads as null while a quoted empty field ("") stays an
# empty string.
_CSV_NULL_MARK = "\u0000"


@dataclass(frozen=True)
class Delivery:
    """One delivered file, which Spark may have written as a folder of parts, and its header."""

    name: str
    parts: tuple[str, ...]
    columns: tuple[str, ...]


def _reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _CSV_NULL_MARK)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("encoding", "UTF-8")
    )


def find_deliveries(spark: SparkSession, path: str) -> list[Delivery]:
    """Every CSV file at ``path`` (a file, a folder or a pattern) with its column names.

    Only the first line of each file is read, of several files at a time.
    """
    parts = defaultdict(list)
    for file in sorted(map(unquote, spark.read.text(path).inputFiles())):
        folder, _, name = file.rpartition("/")
        parts[folder if name.startswith("part-") else file].append(file)
    header = _reader(spark, multiline=False)
    with ThreadPoolExecutor(8) as pool:
        columns = list(pool.map(lambda files: tuple(header.csv(files[0]).columns), parts.values()))
    return [Delivery(name, tuple(files), names) for (name, files), names in zip(parts.items(), columns, strict=True)]


def _fitted(raw: Column, kind: DataType) -> tuple[Column, Column | None]:
    """A text field as ``kind``, and whether its value does not fit; text always does."""
    if isinstance(kind, StringType):
        return raw, None
    if isinstance(kind, DateType):
        return parse_text_date(raw), is_bad_text_date(raw)
    typed = raw.try_cast(kind)
    return typed, (raw != "") & typed.isNull()


def read_deliveries(
    spark: SparkSession,
    deliveries: Iterable[Delivery],
    declared: StructType,
    multiline: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """The rows of all files with the declared columns and types, and the values ``rejected``.

    A column that a file lacks is null in its rows.  A value that does not fit its
    type is null in its column and listed in ``rejected`` as it was.  ``aliases``
    maps a declared name to the one that the files use.
    """
    aliases = aliases or {}
    groups = defaultdict(list)
    for delivery in deliveries:
        groups[delivery.columns].extend(delivery.parts)
    rows = None
    for columns, files in groups.items():
        typed, rejected = [], []
        for field in declared.fields:
            name = aliases.get(field.name, field.name)
            if name not in columns:
                typed.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            if isinstance(field.dataType, StringType) and name == field.name:
                typed.append(f"`{name}`")
                continue
            value, misfit = _fitted(F.col(f"`{name}`"), field.dataType)
            typed.append(value.alias(field.name))
            if misfit is not None:
                entry = F.struct(F.lit(field.name).alias("column_name"), F.col(f"`{name}`").alias("raw_value"))
                rejected.append(F.when(misfit, entry))
        listed = F.array_compact(F.array(*rejected)) if rejected else F.array()
        part = _reader(spark, multiline).csv(files).select(*typed, listed.cast(REJECTED_TYPE).alias(REJECTED))
        rows = part if rows is None else rows.unionByName(part)
    return rows
