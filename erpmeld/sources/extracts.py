"""Extract readers.

Extracts are read with their declared schema (``erpmeld.columns``), never
inferred: no inference scan, stable types in every system, and a column a
system does not deliver simply reads as null.  An optional ``system`` filter
is a plain equality on ``SOURCE_SYSTEM_ERP``, which Spark pushes into the
Parquet scan, so a per-system build reads only that system's row groups.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erpmeld.columns import EXTRACT_SCHEMAS, SYSTEM
from erpmeld.sources.deliveries import find_deliveries, read_deliveries

DEFAULT_LAYOUT = "{root}/{table}.{fmt}"


def extract_path(root: str, table: str, fmt: str = "parquet", layout: str = DEFAULT_LAYOUT) -> str:
    """Location of one extract table.

    ``layout`` is a template with ``{root}``, ``{table}`` (lower case),
    ``{TABLE}`` (upper case) and ``{fmt}``; for example
    ``"{root}/system_1/PRE_{TABLE}.csv"`` for one folder of CSV files per
    system with a file-name prefix.
    """
    return layout.format(root=root.rstrip("/"), table=table, TABLE=table.upper(), fmt=fmt)


def read_extract(
    spark: SparkSession,
    root: str,
    table: str,
    system: str | None = None,
    fmt: str = "parquet",
    layout: str = DEFAULT_LAYOUT,
    multiline: bool = False,
) -> DataFrame:
    """Read one extract table (``mara``, ``afko``, ...) with its declared schema."""
    declared = EXTRACT_SCHEMAS[table]
    path = extract_path(root, table, fmt, layout)
    if fmt == "parquet":
        df = spark.read.schema(declared).parquet(path)
    elif fmt == "csv":
        df = read_csv_extract(spark, path, declared, multiline)
    else:
        raise ValueError(f"unsupported extract format: {fmt}")
    if system is not None:
        df = df.where(F.col(SYSTEM) == system)
    return df


def load_extracts(
    spark: SparkSession,
    root: str,
    tables: Iterable[str],
    system: str | None = None,
    fmt: str = "parquet",
    layout: str = DEFAULT_LAYOUT,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Read several extract tables into a name -> DataFrame mapping."""
    return {t: read_extract(spark, root, t, system=system, fmt=fmt, layout=layout, multiline=multiline) for t in tables}


def load_delivered(spark: SparkSession, root: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    """Several extract tables with exactly the columns their files hold."""
    return {t: read_stored(spark, extract_path(root, t)) for t in tables}


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with the columns of all its files, whichever file has them.

    Columns that only some files have are null in the rows of the others.  Where
    files store a column with different types, its values are read as text.
    """
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    alike: dict[str, list[str]] = {}
    for file in map(unquote, spark.read.parquet(path).inputFiles()):
        alike.setdefault(spark.read.parquet(file).schema.json(), []).append(file)
    frames = [spark.read.parquet(*files) for files in alike.values()]
    types: dict[str, set[str]] = {}
    for name, kind in (pair for frame in frames for pair in frame.dtypes):
        types.setdefault(name, set()).add(kind)
    mixed = {name for name, kinds in types.items() if len(kinds) > 1}
    rows = None
    for frame in frames:
        frame = frame.withColumns({c: F.col(c).cast("string") for c in frame.columns if c in mixed})
        rows = frame if rows is None else rows.unionByName(frame, allowMissingColumns=True)
    return rows


def read_csv_extract(
    spark: SparkSession, path: str, declared: StructType, multiline: bool = False
) -> DataFrame:
    """Read a CSV extract by header name and cast each column to its declared type.

    Every field is read as text first: binding a schema to CSV works by
    position and extracts move columns between systems, and inference would
    strip leading zeros from codes.  Blanks are kept as delivered (a deletion
    flag of one space means something), an empty field is null and a quoted
    empty field an empty string, and a value that does not fit its declared
    type becomes null (``read_deliveries`` lists such values).  Declared columns
    a file lacks are added as typed nulls.  A doubled quote inside a quoted text
    is one quote.  Files are split between tasks; set ``multiline`` where quoted
    texts span lines, which takes one task per file.
    """
    rows = read_deliveries(spark, find_deliveries(spark, path), declared, multiline)
    return rows.select(*declared.fieldNames())


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write an extract as CSV the way ERP exports deliver it (header, text values).

    Blanks are written as they are (Spark would otherwise trim them), null as
    an empty field and an empty string as ``""``.  ``path`` must not exist yet.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
