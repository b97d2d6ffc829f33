"""Publishing jobs and the unified, cross-system views of the products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from erpmeld.columns import EXTRACT_SCHEMAS, MATERIAL_TABLES, ORDER_TABLES
from erpmeld.jobs.materials import LOCAL_MATERIAL_SQL
from erpmeld.jobs.orders import PROCESS_ORDER_SQL
from erpmeld.operators.profiling import key_uniqueness
from erpmeld.plans import audits, landing
from erpmeld.plans.materials import build_local_material
from erpmeld.plans.orders import build_process_order
from erpmeld.plans.publishing import publish_products
from erpmeld.session import work_dir
from erpmeld.sources.extracts import load_extracts
from erpmeld.sources.products import write_product
from erpmeld.sources.systems import SystemSource

ALL_TABLES = tuple(dict.fromkeys(MATERIAL_TABLES + ORDER_TABLES))


def publish_all(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write both products for every system and report the rows written.

    Without ``output_root`` the products go to a new folder under the
    session's shared checkpoint location.
    """
    target = output_root or work_dir(spark, "published")
    return publish_products(spark, load_extracts(spark, root, ALL_TABLES), target)


def publish_local_material(
    spark: SparkSession, root: str, output_root: str, system: str | None = None
) -> str:
    """Build and write the local material product (one system, or all); returns its folder."""
    tables = load_extracts(spark, root, MATERIAL_TABLES, system=system)
    return write_product(build_local_material(tables), output_root, "local_material", tables["marc"])


def publish_process_order(
    spark: SparkSession, root: str, output_root: str, system: str | None = None
) -> str:
    """Build and write the process order product (one system, or all); returns its folder."""
    tables = load_extracts(spark, root, ORDER_TABLES, system=system)
    return write_product(build_process_order(tables), output_root, "process_order", tables["afko"])


def _folder_sources(root: str, systems: Sequence[str], multiline: bool) -> list[SystemSource]:
    """Sources from ``SYSTEM=layout`` texts, layouts below ``root``; see ``extract_path``."""
    pairs = [s.split("=", 1) for s in systems]
    return [SystemSource(name, root, "csv", "{root}/" + layout, multiline=multiline) for name, layout in pairs]


def land_deliveries(
    spark: SparkSession,
    root: str,
    systems: Sequence[str] = ("ERP_A=system_1/PRE_{TABLE}[._]*", "ERP_B=system_2/PRD_{TABLE}[._]*"),
    landing_root: str | None = None,
    tables: Sequence[str] = tuple(EXTRACT_SCHEMAS),
) -> DataFrame:
    """Load the CSV files in each system's own folder into typed tables; report files, values and misfits.

    ``systems`` says where the files of a system lie below ``root``.  See
    :func:`erpmeld.plans.landing.land_deliveries` for what is written.
    """
    target = landing_root or work_dir(spark, "landed")
    return landing.land_deliveries(spark, _folder_sources(root, systems, True), tables, target)


def publish_from_folders(
    spark: SparkSession,
    root: str,
    systems: Sequence[str] = ("ERP_A=system_1/PRE_{TABLE}[._]*", "ERP_B=system_2/PRD_{TABLE}[._]*"),
    output_root: str | None = None,
) -> DataFrame:
    """Build both products from each system's own folder of CSV files; report control totals.

    The typed tables, rejected values and columns that only some systems deliver
    go to ``<output_root>/landed``, the products beside them.  A rerun replaces the
    output of the systems it covers.
    """
    target = output_root or work_dir(spark, "published")
    landed = f"{target}/landed"
    land_deliveries(spark, root, systems, landed, ALL_TABLES)
    return landing.publish_landed(spark, landing.read_landed(spark, landed, ALL_TABLES), target)


def unified_materials(spark: SparkSession, root: str) -> DataFrame:
    """Local material rows of all systems together (each system built alone)."""
    return build_local_material(load_extracts(spark, root, MATERIAL_TABLES))


def unified_orders(spark: SparkSession, root: str) -> DataFrame:
    """Process order rows of all systems together (each system built alone)."""
    return build_process_order(load_extracts(spark, root, ORDER_TABLES))


def unified_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness of each primary key over all systems together, for both products."""
    tables = load_extracts(spark, root, ALL_TABLES)
    products = {
        "unified_materials": build_local_material(tables),
        "unified_orders": build_process_order(tables),
    }
    return audits.union_all(
        key_uniqueness(df, [], ["primary_key_intra", "primary_key_inter"]).selectExpr(
            f"'{name}' AS product", "key_column", "n_rows", "n_duplicate_keys", "is_unique"
        )
        for name, df in products.items()
    )


PUBLISH_ALL_SQL = f"""
WITH lm AS ({LOCAL_MATERIAL_SQL}),
po AS ({PROCESS_ORDER_SQL}),
lc AS (SELECT SOURCE_SYSTEM_ERP, count(*) AS n FROM lm GROUP BY 1),
pc AS (SELECT SOURCE_SYSTEM_ERP, count(*) AS n FROM po GROUP BY 1)
SELECT 'local_material' AS product, s.SOURCE_SYSTEM_ERP, coalesce(lc.n, 0) AS n_rows
FROM (SELECT DISTINCT SOURCE_SYSTEM_ERP FROM marc) s LEFT JOIN lc USING (SOURCE_SYSTEM_ERP)
UNION ALL
SELECT 'process_order', s.SOURCE_SYSTEM_ERP, coalesce(pc.n, 0)
FROM (SELECT DISTINCT SOURCE_SYSTEM_ERP FROM afko) s LEFT JOIN pc USING (SOURCE_SYSTEM_ERP)
"""

UNIFIED_MATERIALS_SQL = LOCAL_MATERIAL_SQL
UNIFIED_ORDERS_SQL = PROCESS_ORDER_SQL


def _key_check_sql(product: str, sql: str) -> str:
    parts = []
    for key in ("primary_key_intra", "primary_key_inter"):
        parts.append(
            f"SELECT '{product}' AS product, '{key}' AS key_column, count(*) AS n_rows, "
            f"count(*) - (count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END)) "
            f"AS n_duplicate_keys FROM ({sql})"
        )
    return " UNION ALL ".join(parts)


UNIFIED_KEY_CHECK_SQL = f"""
SELECT product, key_column, n_rows, CAST(n_duplicate_keys AS BIGINT) AS n_duplicate_keys,
       n_duplicate_keys = 0 AS is_unique
FROM ({_key_check_sql('unified_materials', LOCAL_MATERIAL_SQL)}
      UNION ALL {_key_check_sql('unified_orders', PROCESS_ORDER_SQL)})
"""
