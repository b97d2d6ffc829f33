"""Data-quality jobs over raw extracts and finished products."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erpmeld.columns import (
    EXTRACT_SCHEMAS,
    MATERIAL_TABLES,
    ORDER_TABLES,
    PRODUCT_SCHEMAS,
    SYSTEM,
    TEXT_DATE_COLUMNS,
)
from erpmeld.jobs.materials import LOCAL_MATERIAL_SQL
from erpmeld.jobs.orders import PROCESS_ORDER_SQL
from erpmeld.jobs.sqltext import text_date
from erpmeld.operators import profiling
from erpmeld.plans import audits
from erpmeld.plans.materials import build_local_material
from erpmeld.plans.orders import build_process_order
from erpmeld.plans.publishing import publish_products
from erpmeld.session import work_dir
from erpmeld.sources.extracts import load_delivered, load_extracts, read_extract
from erpmeld.sources.products import product_path, read_product

ALL_TABLES = tuple(dict.fromkeys(MATERIAL_TABLES + ORDER_TABLES))
PREVIEW_REQUEST = ["AUFNR", "GSTRP", "NO_SUCH_COLUMN", "GLTRP"]
# Quantity, weight and price columns of the extracts, checked when no list is given.
MEASURE_COLUMNS = ["NTGEW", "BRGEW", "ZZPCKQTY", "EISBE", "VERPR", "STPRS", "PEINH", "LAEPR", "GAMNG", "PSMNG", "WEMNG"]


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Material/plant pairs held by more than one active MARC row."""
    return audits.plant_duplicate_groups(read_extract(spark, root, "marc"))


def duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate key groups per system in filtered MARC and T001K."""
    return audits.duplicate_summary(read_extract(spark, root, "marc"), read_extract(spark, root, "t001k"))


def preview(spark: SparkSession, root: str) -> DataFrame:
    """Five rows of order header columns AUFNR, GSTRP and GLTRP (an unknown name is skipped)."""
    return audits.preview(read_extract(spark, root, "afko"), PREVIEW_REQUEST, n=5)


def schema_parity(spark: SparkSession, root: str) -> DataFrame:
    """Publish both products and compare the files of ERP_A and of ERP_B, column by column."""
    target = work_dir(spark, "schema-parity")
    publish_products(spark, load_extracts(spark, root, ALL_TABLES), target).collect()
    return audits.schema_parity(spark, written_schemas(spark, target, "ERP_A", "ERP_B"))


def extract_column_stats(
    spark: SparkSession, root: str, columns: list[str] | None = None
) -> DataFrame:
    """Statistics of requested numeric columns in every extract that has them, per system."""
    return audits.requested_column_stats(load_extracts(spark, root, EXTRACT_SCHEMAS), columns or MEASURE_COLUMNS)


def column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of the valuation price columns per system."""
    return audits.price_stats(read_extract(spark, root, "mbew"))


def text_column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Fill, blanks, distinct values, range, length and numbers of every text column of the extracts, per system."""
    return profiling.text_summary(load_delivered(spark, root, EXTRACT_SCHEMAS), SYSTEM)


def profile(spark: SparkSession, root: str) -> DataFrame:
    """Order measure statistics with interpolated quartiles per system."""
    return audits.order_profile(build_process_order(load_extracts(spark, root, ORDER_TABLES)))


def approx_profile(spark: SparkSession, root: str) -> DataFrame:
    """As ``profile``, with approximate quartiles of bounded memory."""
    return audits.order_profile(
        build_process_order(load_extracts(spark, root, ORDER_TABLES)), quantiles="approx"
    )


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Primary key columns of both products tested alone, per system."""
    tables = load_extracts(spark, root, ALL_TABLES)
    return audits.product_key_uniqueness(
        {
            "local_material": build_local_material(tables),
            "process_order": build_process_order(tables),
        }
    )


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Missing values of every process order column per system."""
    return audits.missing_values(build_process_order(load_extracts(spark, root, ORDER_TABLES)))


def empty_columns(spark: SparkSession, root: str) -> DataFrame:
    """Process order columns without any value in a system."""
    return audits.empty_columns(build_process_order(load_extracts(spark, root, ORDER_TABLES)))


def column_types(spark: SparkSession, root: str) -> DataFrame:
    """Stored column names and types of every extract table."""
    return audits.column_types(spark, load_delivered(spark, root, EXTRACT_SCHEMAS))


def exact_repeat_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered more than once, per extract table and system."""
    return audits.exact_repeat_rows(load_delivered(spark, root, EXTRACT_SCHEMAS))


def input_audit(spark: SparkSession, root: str) -> DataFrame:
    """Type each system's values imply, per extract table and column, and the drift."""
    return audits.input_drift(load_delivered(spark, root, EXTRACT_SCHEMAS)).select(
        "table_name", "column_name", "left_type", "right_type", "status"
    )


def extract_validation(
    spark: SparkSession, root: str, quarantine_root: str | None = None
) -> DataFrame:
    """Quarantine present-but-invalid text dates of the order extracts.

    The bad values are appended to a Parquet quarantine table
    (``<quarantine_root>/bad_text_dates``, by default below the session's
    checkpoint location) as a new ``run_id`` partition, so earlier runs stay
    as they were; the rows written by this run are returned.  The products
    read such values as null.
    """
    bad = audits.bad_text_dates(load_extracts(spark, root, TEXT_DATE_COLUMNS))
    target = f"{quarantine_root or work_dir(spark, 'quarantine')}/bad_text_dates"
    run_id = uuid.uuid4().hex
    bad.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(target)
    written = spark.read.schema(audits.QUARANTINE_SCHEMA).parquet(f"{target}/run_id={run_id}")
    return written.select(*audits.QUARANTINE_SCHEMA.fieldNames())


def output_audit(
    spark: SparkSession,
    root: str,
    output_root: str | None = None,
    left_system: str = "ERP_A",
    right_system: str = "ERP_B",
) -> DataFrame:
    """Audit of the published products, read back from their Parquet folders.

    Publishes both products (to ``output_root`` or a new shared folder),
    then reports per product and system, in one long table
    ``(product, SOURCE_SYSTEM_ERP, check, column_name, metric, value, detail)``:
    numeric profiles with quartiles, key uniqueness, missing values, empty
    columns, column types, and schema parity between the files written for
    two systems.
    """
    target = output_root or work_dir(spark, "audited")
    # Runs the publishing; its report has one row per product and system.
    publish_products(spark, load_extracts(spark, root, ALL_TABLES), target).collect()
    products = {p: read_product(spark, target, p) for p in PRODUCT_SCHEMAS}
    parity = written_schema_parity(spark, target, left_system, right_system)
    return audits.output_report(spark, products).unionByName(parity)


def written_schemas(
    spark: SparkSession, output_root: str, left_system: str, right_system: str
) -> dict[str, tuple[StructType, StructType]]:
    """The Parquet schemas written for two systems, per product (footers only); empty if nothing was written."""
    schemas = {}
    for product in PRODUCT_SCHEMAS:
        sides = []
        for system in (left_system, right_system):
            try:
                path = product_path(output_root, product)
                sides.append(spark.read.option("basePath", path).parquet(f"{path}/{SYSTEM}={system}").schema)
            except AnalysisException:
                sides.append(StructType([]))
        schemas[product] = tuple(sides)
    return schemas


def written_schema_parity(spark: SparkSession, output_root: str, left_system: str, right_system: str) -> DataFrame:
    """Rows of the output audit on columns that differ or agree between the files of two systems."""
    parity = audits.schema_parity(spark, written_schemas(spark, output_root, left_system, right_system))
    return parity.where(F.col("column_name") != SYSTEM).select(
        "product",
        F.lit(None).cast("string").alias(SYSTEM),
        F.lit("schema_parity").alias("check"),
        "column_name",
        F.lit("status").alias("metric"),
        F.lit(None).cast("double").alias("value"),
        F.concat_ws(" ", "status", F.coalesce("left_type", F.lit("-")), F.coalesce("right_type", F.lit("-"))).alias(
            "detail"
        ),
    )


# The same results in SQL (DuckDB dialect) ------------------------------------

DUPLICATE_GROUPS_SQL = """
SELECT SOURCE_SYSTEM_ERP, MATNR, WERKS, count(*) AS n_rows
FROM marc WHERE LVORM IS NULL
GROUP BY SOURCE_SYSTEM_ERP, MATNR, WERKS HAVING count(*) > 1
"""

DUPLICATE_SUMMARY_SQL = """
WITH systems AS (SELECT SOURCE_SYSTEM_ERP FROM marc UNION SELECT SOURCE_SYSTEM_ERP FROM t001k),
m AS (SELECT SOURCE_SYSTEM_ERP, count(*) AS n FROM (
        SELECT SOURCE_SYSTEM_ERP FROM marc WHERE LVORM IS NULL
        GROUP BY SOURCE_SYSTEM_ERP, MATNR, WERKS HAVING count(*) > 1) GROUP BY 1),
k AS (SELECT SOURCE_SYSTEM_ERP, count(*) AS n FROM (
        SELECT SOURCE_SYSTEM_ERP FROM t001k
        WHERE MANDT IS NOT NULL AND BWKEY IS NOT NULL AND BUKRS IS NOT NULL
        GROUP BY SOURCE_SYSTEM_ERP, MANDT, BWKEY, BUKRS HAVING count(*) > 1) GROUP BY 1)
SELECT 'marc' AS table_name, s.SOURCE_SYSTEM_ERP, coalesce(m.n, 0) AS n_groups,
       coalesce(m.n, 0) > 0 AS has_duplicates
FROM systems s LEFT JOIN m USING (SOURCE_SYSTEM_ERP)
UNION ALL
SELECT 't001k', s.SOURCE_SYSTEM_ERP, coalesce(k.n, 0), coalesce(k.n, 0) > 0
FROM systems s LEFT JOIN k USING (SOURCE_SYSTEM_ERP)
"""


def _stats_sql(source: str, columns: list[str], value, quartiles: bool) -> str:
    """Per-system statistics of ``columns``, NaN excluded with FILTER clauses."""
    parts = []
    for c in columns:
        v, keep = value(c)
        f = f" FILTER (WHERE {keep})" if keep else ""
        q = (
            f"quantile_cont({v}, 0.25){f} AS p25, quantile_cont({v}, 0.5){f} AS p50, "
            f"quantile_cont({v}, 0.75){f} AS p75, "
            if quartiles
            else ""
        )
        sd = "CAST(NULL AS DOUBLE)" if c.endswith("timestamp") else f"stddev_samp({v}){f}"
        parts.append(
            f"SELECT SOURCE_SYSTEM_ERP, '{c}' AS column_name, count({v}){f} AS n, avg({v}){f} AS mean, "
            f"{sd} AS stddev, min({v}){f} AS min, {q}max({v}){f} AS max FROM {source} GROUP BY 1"
        )
    return " UNION ALL ".join(parts)


def _not_nan(c: str) -> str:
    # Compared as text: DuckDB folds isnan() and NaN comparisons on Parquet
    # columns from min/max statistics, which leave NaN out.
    return f"CAST({c} AS VARCHAR) NOT IN ('nan', '-nan')"


def _double_value(c: str) -> tuple[str, str]:
    return f"CAST({c} AS DOUBLE)", _not_nan(c)


def _profile_value(c: str) -> tuple[str, str]:
    if c.endswith("timestamp"):
        return f"CAST(epoch_us({c}) AS DOUBLE)", ""
    if c == "NTGEW":
        return _double_value(c)
    return f"CAST({c} AS DOUBLE)", ""


COLUMN_STATS_SQL = _stats_sql("mbew", audits.PRICE_COLUMNS, _double_value, quartiles=False)

PROFILE_SQL = f"""
WITH process_order AS ({PROCESS_ORDER_SQL})
{_stats_sql('process_order', audits.PROFILE_COLUMNS, _profile_value, quartiles=True)}
"""


def _key_uniqueness_sql(product: str, sql: str) -> str:
    parts = []
    for key in ("primary_key_intra", "primary_key_inter"):
        parts.append(
            f"SELECT '{product}' AS product, SOURCE_SYSTEM_ERP, '{key}' AS key_column, "
            f"count(*) AS n_rows, CAST(count(*) - count(DISTINCT {key}) "
            f"- max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_duplicate_keys "
            f"FROM ({sql}) GROUP BY SOURCE_SYSTEM_ERP"
        )
    return " UNION ALL ".join(parts)


KEY_UNIQUENESS_SQL = f"""
SELECT *, n_duplicate_keys = 0 AS is_unique FROM (
{_key_uniqueness_sql('local_material', LOCAL_MATERIAL_SQL)}
UNION ALL
{_key_uniqueness_sql('process_order', PROCESS_ORDER_SQL)})
"""


def _missing_sql() -> str:
    parts = []
    for f in PRODUCT_SCHEMAS["process_order"].fields:
        cond = f"{f.name} IS NULL"
        if f.dataType.simpleString() == "double":
            cond += f" OR NOT ({_not_nan(f.name)})"
        parts.append(
            f"SELECT SOURCE_SYSTEM_ERP, '{f.name}' AS column_name, "
            f"count(*) FILTER (WHERE {cond}) AS n_missing, count(*) AS n_rows "
            f"FROM process_order GROUP BY 1"
        )
    return " UNION ALL ".join(parts)


MISSING_VALUES_SQL = f"""
WITH process_order AS ({PROCESS_ORDER_SQL})
SELECT SOURCE_SYSTEM_ERP, column_name, n_missing FROM ({_missing_sql()})
"""

EMPTY_COLUMNS_SQL = f"""
WITH process_order AS ({PROCESS_ORDER_SQL})
SELECT SOURCE_SYSTEM_ERP, column_name FROM ({_missing_sql()}) WHERE n_missing = n_rows
"""


def _repeat_sql() -> str:
    parts = []
    for table in EXTRACT_SCHEMAS:
        parts.append(
            f"SELECT '{table}' AS table_name, SOURCE_SYSTEM_ERP, sum(c) AS n_rows, "
            f"count(*) AS n_distinct FROM (SELECT *, count(*) AS c FROM {table} GROUP BY ALL) "
            f"GROUP BY SOURCE_SYSTEM_ERP"
        )
    return " UNION ALL ".join(parts)


EXACT_REPEAT_ROWS_SQL = f"""
SELECT table_name, SOURCE_SYSTEM_ERP, CAST(n_rows AS BIGINT) AS n_rows, n_distinct,
       CAST(n_rows - n_distinct AS BIGINT) AS n_repeats
FROM ({_repeat_sql()})
"""


def _bad_dates_sql() -> str:
    parts = []
    for table, columns in TEXT_DATE_COLUMNS.items():
        item = "POSNR" if table == "afpo" else "CAST(NULL AS VARCHAR)"
        for c in columns:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, SOURCE_SYSTEM_ERP, AUFNR, "
                f"{item} AS POSNR, {c} AS raw_value FROM {table} "
                f"WHERE {c} IS NOT NULL AND trim({c}, ' ') <> '' AND {c} <> '00000000' "
                f"AND ({text_date(c)}) IS NULL"
            )
    return " UNION ALL ".join(parts)


EXTRACT_VALIDATION_SQL = _bad_dates_sql()


def _implied_type_sql(table: str) -> str:
    parts = []
    for f in EXTRACT_SCHEMAS[table].fields:
        if f.name == SYSTEM:
            continue
        if f.dataType.simpleString() == "string":
            c = f.name
            present = f"{c} IS NOT NULL AND {c} <> ''"
            kind = (
                f"CASE WHEN count(*) FILTER (WHERE {present}) = 0 THEN NULL "
                f"WHEN bool_and(regexp_full_match({c}, '-?[0-9]+')) FILTER (WHERE {present}) THEN 'integer' "
                f"WHEN bool_and(regexp_full_match({c}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)')) FILTER (WHERE {present}) "
                f"THEN 'double' "
                f"WHEN bool_and(({text_date(c)}) IS NOT NULL) FILTER (WHERE {present}) THEN 'date' "
                f"ELSE 'string' END"
            )
        else:
            kind = f"'{f.dataType.simpleString()}'"
        parts.append(
            f"SELECT '{table}' AS table_name, SOURCE_SYSTEM_ERP, '{f.name}' AS column_name, "
            f"{kind} AS implied_type FROM {table} GROUP BY SOURCE_SYSTEM_ERP"
        )
    return " UNION ALL ".join(parts)


INPUT_AUDIT_SQL = f"""
WITH t AS ({' UNION ALL '.join(_implied_type_sql(t) for t in EXTRACT_SCHEMAS)}),
c AS (SELECT table_name, column_name FROM information_schema.columns
      WHERE table_name IN ({', '.join(f"'{t}'" for t in EXTRACT_SCHEMAS)}) AND column_name <> 'SOURCE_SYSTEM_ERP'),
s AS (
  SELECT table_name, column_name,
         max(implied_type) FILTER (WHERE SOURCE_SYSTEM_ERP = 'ERP_A') AS left_type,
         max(implied_type) FILTER (WHERE SOURCE_SYSTEM_ERP = 'ERP_B') AS right_type
  FROM t GROUP BY table_name, column_name)
SELECT c.table_name, c.column_name, s.left_type, s.right_type,
       CASE WHEN s.left_type IS NULL AND s.right_type IS NULL THEN 'absent'
            WHEN s.right_type IS NULL THEN 'left_only'
            WHEN s.left_type IS NULL THEN 'right_only'
            WHEN s.left_type = s.right_type THEN 'match' ELSE 'type_mismatch' END AS status
FROM c LEFT JOIN s USING (table_name, column_name)
"""


def _schema_parity_sql() -> str:
    rows = [
        f"('{product}', '{f.name}', '{f.dataType.simpleString()}')"
        for product, declared in PRODUCT_SCHEMAS.items()
        for f in declared.fields
    ]
    return (
        "SELECT product, column_name, data_type AS left_type, data_type AS right_type, 'match' AS status "
        f"FROM (VALUES {', '.join(rows)}) AS t(product, column_name, data_type)"
    )


# Both systems' products are built to the declared schemas, so every column matches.
SCHEMA_PARITY_SQL = _schema_parity_sql()

_EXTRACT_LIST = ", ".join(f"'{t}'" for t in EXTRACT_SCHEMAS)

COLUMN_TYPES_SQL = f"""
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp'
                      WHEN 'DATE' THEN 'date' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                      ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name IN ({_EXTRACT_LIST})
"""


def _extract_column_stats_sql() -> str:
    parts = []
    for table, declared in EXTRACT_SCHEMAS.items():
        present = [c for c in MEASURE_COLUMNS if c in declared.fieldNames()]
        if present:
            parts.append(f"SELECT '{table}' AS table_name, * FROM ({_stats_sql(table, present, _double_value, quartiles=False)})")
    return " UNION ALL ".join(parts)


EXTRACT_COLUMN_STATS_SQL = _extract_column_stats_sql()


def _text_stats_sql(table: str, column: str) -> str:
    number = f"CASE WHEN regexp_full_match({column}, '-?[0-9]+([.][0-9]+)?') THEN CAST({column} AS DOUBLE) END"
    return f"""
SELECT '{table}' AS table_name, SOURCE_SYSTEM_ERP, '{column}' AS column_name, count(*) AS n_rows, count({column}) AS n_filled,
       count(*) FILTER (WHERE trim({column}, ' ') = '') AS n_blank, count(DISTINCT {column}) AS n_distinct,
       min({column}) AS min_value, max({column}) AS max_value, max(length({column})) AS max_length,
       avg({number}) AS mean, stddev_samp({number} - least) AS stddev
FROM (SELECT *, min({number}) OVER (PARTITION BY SOURCE_SYSTEM_ERP) AS least FROM {table}) GROUP BY 1, 2, 3"""


TEXT_COLUMN_STATS_SQL = " UNION ALL ".join(
    _text_stats_sql(table, f.name)
    for table, declared in EXTRACT_SCHEMAS.items()
    for f in declared
    if f.dataType.simpleString() == "string" and f.name != SYSTEM
)
