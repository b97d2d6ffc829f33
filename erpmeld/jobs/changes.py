"""Change-document jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erpmeld.jobs.sqltext import text_date
from erpmeld.plans import changes as plan
from erpmeld.sources.extracts import read_extract


def order_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Change documents, items and fields per production order."""
    return plan.order_change_counts(read_extract(spark, root, "afko"), read_extract(spark, root, "cdpos"))


def change_activity_by_field(spark: SparkSession, root: str) -> DataFrame:
    """Monthly field changes per table, field and change kind."""
    return plan.change_activity_by_field(read_extract(spark, root, "cdpos"))


def latest_field_values(spark: SparkSession, root: str) -> DataFrame:
    """Current value of each changed order field."""
    return plan.latest_field_values(read_extract(spark, root, "cdpos"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Late-extracted item receipts and change documents per system and month."""
    return plan.late_arrival_report(read_extract(spark, root, "afpo"), read_extract(spark, root, "cdpos"))


def finish_date_changes(spark: SparkSession, root: str) -> DataFrame:
    """Net movement of each order's basic finish date according to change documents."""
    return plan.finish_date_changes(read_extract(spark, root, "cdpos"))



ORDER_CHANGE_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM cdpos),
g AS (SELECT SOURCE_SYSTEM_ERP, OBJECTID, count(DISTINCT CHANGENR) AS n_change_docs,
             count(*) AS n_items, count(DISTINCT (TABNAME, FNAME)) AS n_fields,
             max(changed_at) AS last_changed_at
      FROM c GROUP BY 1, 2),
o AS (SELECT DISTINCT SOURCE_SYSTEM_ERP, AUFNR FROM afko)
SELECT o.SOURCE_SYSTEM_ERP, o.AUFNR, coalesce(n_change_docs, 0) AS n_change_docs,
       coalesce(n_items, 0) AS n_items, coalesce(n_fields, 0) AS n_fields,
       CAST(timezone('UTC', last_changed_at) AS TIMESTAMP) AS last_changed_at
FROM o LEFT JOIN g ON g.SOURCE_SYSTEM_ERP = o.SOURCE_SYSTEM_ERP AND g.OBJECTID = o.AUFNR
"""

CHANGE_ACTIVITY_BY_FIELD_SQL = """
SELECT SOURCE_SYSTEM_ERP, TABNAME, FNAME,
       CAST(date_trunc('month', timezone('UTC', changed_at)) AS DATE) AS month, CHNGIND,
       count(*) AS n_items, count(DISTINCT OBJECTID) AS n_orders
FROM (SELECT DISTINCT * FROM cdpos) GROUP BY 1, 2, 3, 4, 5
"""

LATEST_FIELD_VALUES_SQL = """
SELECT SOURCE_SYSTEM_ERP, OBJECTID, TABNAME, FNAME, VALUE_NEW AS value,
       CAST(timezone('UTC', changed_at) AS TIMESTAMP) AS changed_at, CHANGENR
FROM (SELECT *, row_number() OVER (PARTITION BY SOURCE_SYSTEM_ERP, OBJECTID, TABNAME, FNAME
                                   ORDER BY changed_at DESC, CHANGENR DESC, VALUE_NEW ASC NULLS LAST) AS rn
      FROM cdpos)
WHERE rn = 1
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH e AS (
  SELECT 'afpo' AS table_name, SOURCE_SYSTEM_ERP,
         CAST({text_date('LTRMI')} AS TIMESTAMP) AS ev, timezone('UTC', extracted_at) AS ex
  FROM afpo
  UNION ALL
  SELECT 'cdpos', SOURCE_SYSTEM_ERP, timezone('UTC', changed_at), timezone('UTC', extracted_at)
  FROM cdpos)
SELECT table_name, SOURCE_SYSTEM_ERP, CAST(date_trunc('month', ev) AS DATE) AS month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ex) - epoch_us(ev) > 30 * 86400000000) AS n_late,
       CAST(max(floor((epoch_us(ex) - epoch_us(ev)) / 86400000000)) AS INTEGER) AS max_delay_days
FROM e WHERE ev IS NOT NULL GROUP BY 1, 2, 3
"""

FINISH_DATE_CHANGES_SQL = f"""
WITH u AS (
  SELECT DISTINCT SOURCE_SYSTEM_ERP, OBJECTID, CHANGENR, VALUE_OLD, VALUE_NEW, changed_at
  FROM cdpos WHERE TABNAME = 'AFKO' AND FNAME = 'GLTRP' AND CHNGIND = 'U'),
r AS (
  SELECT *,
         row_number() OVER (PARTITION BY SOURCE_SYSTEM_ERP, OBJECTID
                            ORDER BY changed_at, CHANGENR, VALUE_OLD NULLS LAST) = 1 AS is_first,
         row_number() OVER (PARTITION BY SOURCE_SYSTEM_ERP, OBJECTID
                            ORDER BY changed_at DESC, CHANGENR DESC, VALUE_NEW NULLS LAST) = 1 AS is_last
  FROM u),
g AS (
  SELECT SOURCE_SYSTEM_ERP, OBJECTID, count(*) AS n_changes,
         max(CASE WHEN is_first THEN VALUE_OLD END) AS old_text,
         max(CASE WHEN is_last THEN VALUE_NEW END) AS new_text,
         max(changed_at) AS last_changed_at
  FROM r GROUP BY 1, 2)
SELECT SOURCE_SYSTEM_ERP, OBJECTID AS AUFNR, n_changes, {text_date('old_text')} AS first_gltrp,
       {text_date('new_text')} AS last_gltrp,
       CAST({text_date('new_text')} - {text_date('old_text')} AS INTEGER) AS net_shift_days,
       CAST(timezone('UTC', last_changed_at) AS TIMESTAMP) AS last_changed_at
FROM g
"""
