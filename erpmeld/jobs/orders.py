"""Order jobs: the process order product, its steps and variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erpmeld.columns import AFKO_DATES, ORDER_TABLES
from erpmeld.jobs.sqltext import AS_OF_SQL, live_old_number, nulls_last, text_date
from erpmeld.plans import orders as plan
from erpmeld.session import work_dir
from erpmeld.sources.extracts import load_extracts, read_extract
from erpmeld.sources.products import read_product, write_product


def process_order(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Process order product for every system in the extracts (as-of 2024-12-01).

    Writes one folder per system below ``output_root``, replacing earlier
    output, and returns the rows read back.  Without ``output_root`` they go to
    a new folder under the session's shared checkpoint location.
    """
    tables = load_extracts(spark, root, ORDER_TABLES)
    target = output_root or work_dir(spark, "process-order")
    write_product(plan.build_process_order(tables), target, "process_order", tables["afko"])
    return read_product(spark, target, "process_order")


def process_order_corrected_labels(spark: SparkSession, root: str) -> DataFrame:
    """Process order product with bucket labels that match the deviation's sign."""
    return plan.build_process_order(
        load_extracts(spark, root, ORDER_TABLES), corrected_labels=True
    )


def process_order_with_changes(spark: SparkSession, root: str) -> DataFrame:
    """Process order rows joined to the change document items of their order."""
    tables = load_extracts(spark, root, ORDER_TABLES)
    return plan.build_process_order(tables, changes=read_extract(spark, root, "cdpos"))


def order_headers(spark: SparkSession, root: str) -> DataFrame:
    """Order headers with parsed dates and month-start planning dates."""
    return plan.order_headers(read_extract(spark, root, "afko"))


def order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order items, one survivor per system, order and item."""
    return plan.order_items(read_extract(spark, root, "afpo"))


def order_master(spark: SparkSession, root: str) -> DataFrame:
    """Order master rows with parsed dates."""
    return plan.order_master(read_extract(spark, root, "aufk"))


def order_materials(spark: SparkSession, root: str) -> DataFrame:
    """Live materials with global number, net weight and material type."""
    return plan.order_materials(read_extract(spark, root, "mara"))


def order_integration(spark: SparkSession, root: str) -> DataFrame:
    """Headers joined to items, master data and materials, with the final finish date."""
    return plan.build_order_integration(load_extracts(spark, root, ORDER_TABLES))


_HEADER_DATES = ",\n       ".join(f"{text_date(c)} AS {c}" for c in AFKO_DATES)

ORDER_HEADERS_SQL = f"""
SELECT SOURCE_SYSTEM_ERP, MANDT, AUFNR, {_HEADER_DATES},
       FTRMP, DISPO, FEVOR, PLGRP, FHORI, AUFPL,
       CAST(date_trunc('month', coalesce({text_date('GSTRP')}, {AS_OF_SQL})) AS DATE) AS start_date,
       CAST(date_trunc('month', coalesce({text_date('GSTRS')}, {AS_OF_SQL})) AS DATE) AS finish_date
FROM afko
"""

ORDER_ITEMS_SQL = f"""
SELECT SOURCE_SYSTEM_ERP, AUFNR, POSNR, DWERK, MATNR, MEINS, KDAUF, KDPOS, LTRMI
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY SOURCE_SYSTEM_ERP, AUFNR, POSNR
    ORDER BY {nulls_last(["DWERK", "MATNR", "MEINS", "KDAUF", "KDPOS", "LTRMI"])}) AS rn
  FROM (
    SELECT SOURCE_SYSTEM_ERP, AUFNR, POSNR, DWERK, MATNR, MEINS, KDAUF, KDPOS,
           {text_date('LTRMI')} AS LTRMI
    FROM afpo)
) WHERE rn = 1
"""

ORDER_MASTER_SQL = f"""
SELECT SOURCE_SYSTEM_ERP, AUFNR, OBJNR, {text_date('ERDAT')} AS ERDAT, ERNAM, AUART,
       {text_date('ZZGLTRP_ORIG')} AS ZZGLTRP_ORIG, ZZPRO_TEXT
FROM aufk
"""

ORDER_MATERIALS_SQL = f"""
SELECT SOURCE_SYSTEM_ERP, MATNR, ZZMDGM AS global_material_number, NTGEW, MTART
FROM mara WHERE {live_old_number()} AND LVORM IS NULL
"""

ORDER_INTEGRATION_SQL = f"""
WITH h AS ({ORDER_HEADERS_SQL}),
i AS ({ORDER_ITEMS_SQL}),
m AS ({ORDER_MASTER_SQL}),
t AS ({ORDER_MATERIALS_SQL})
SELECT i.MATNR, h.AUFNR, h.SOURCE_SYSTEM_ERP, h.MANDT, h.GLTRP, h.GSTRP, h.FTRMS, h.GLTRS,
       h.GSTRS, h.GSTRI, h.GETRI, h.GLTRI, h.FTRMI, h.FTRMP, h.DISPO, h.FEVOR, h.PLGRP,
       h.FHORI, h.AUFPL, h.start_date, coalesce(m.ZZGLTRP_ORIG, h.GLTRP) AS finish_date,
       i.POSNR, i.DWERK, i.MEINS, i.KDAUF, i.KDPOS, i.LTRMI, m.OBJNR, m.ERDAT, m.ERNAM,
       m.AUART, m.ZZGLTRP_ORIG, m.ZZPRO_TEXT, t.global_material_number, t.NTGEW, t.MTART
FROM h
LEFT JOIN i ON i.SOURCE_SYSTEM_ERP = h.SOURCE_SYSTEM_ERP AND i.AUFNR = h.AUFNR
LEFT JOIN m ON m.SOURCE_SYSTEM_ERP = h.SOURCE_SYSTEM_ERP AND m.AUFNR = h.AUFNR
LEFT JOIN t ON t.SOURCE_SYSTEM_ERP = h.SOURCE_SYSTEM_ERP AND t.MATNR = i.MATNR
"""


def _process_order_sql(corrected_labels: bool) -> str:
    negative, positive = (
        ("LATE DELIVERY", "EARLY DELIVERY") if corrected_labels else ("EARLY DELIVERY", "LATE DELIVERY")
    )
    return f"""
WITH j AS ({ORDER_INTEGRATION_SQL}),
d AS (SELECT *, CAST(ZZGLTRP_ORIG - LTRMI AS INTEGER) AS dev FROM j)
SELECT MATNR, AUFNR, SOURCE_SYSTEM_ERP, MANDT, GLTRP, GSTRP, FTRMS, GLTRS, GSTRS, GSTRI,
       GETRI, GLTRI, FTRMI, FTRMP, DISPO, FEVOR, PLGRP, FHORI, AUFPL, start_date, finish_date,
       POSNR, DWERK, MEINS, KDAUF, KDPOS, LTRMI, OBJNR, ERDAT, ERNAM, AUART, ZZGLTRP_ORIG,
       ZZPRO_TEXT, global_material_number, NTGEW, MTART,
       concat_ws('-', AUFNR, POSNR, DWERK) AS primary_key_intra,
       concat_ws('-', SOURCE_SYSTEM_ERP, AUFNR, POSNR, DWERK) AS primary_key_inter,
       CAST(dev >= 0 AS INTEGER) AS on_time_flag,
       dev AS actual_on_time_deviation,
       CASE WHEN dev < 0 THEN '{negative}' WHEN dev = 0 THEN 'ON-TIME DELIVERY'
            WHEN dev > 0 THEN '{positive}' ELSE 'UNKNOWN' END AS late_delivery_bucket,
       CASE WHEN KDAUF IS NOT NULL THEN 'MTO' ELSE 'MTS' END AS mto_vs_mts_flag,
       CAST(LTRMI AS TIMESTAMP) AS order_finish_timestamp,
       CAST(GSTRI AS TIMESTAMP) AS order_start_timestamp
FROM d
"""


PROCESS_ORDER_SQL = _process_order_sql(corrected_labels=False)
PROCESS_ORDER_CORRECTED_LABELS_SQL = _process_order_sql(corrected_labels=True)

PROCESS_ORDER_WITH_CHANGES_SQL = f"""
WITH p AS ({PROCESS_ORDER_SQL})
SELECT p.*, c.CHANGENR, c.TABNAME, c.FNAME, c.CHNGIND, c.VALUE_NEW, c.VALUE_OLD,
       CAST(timezone('UTC', c.changed_at) AS TIMESTAMP) AS changed_at
FROM p LEFT JOIN cdpos c ON c.SOURCE_SYSTEM_ERP = p.SOURCE_SYSTEM_ERP AND c.OBJNR = p.OBJNR
"""
